"""Account jobs equal a one-request-at-a-time Python model of the back end."""

import datetime as dt
import hashlib
import json
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F
from rivulet.operators.lookup import shared_lookup

FIELDS = {"uid", "username", "userPwd"}


def _strip(s):
    return re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", s)


def _md5(s):
    return hashlib.md5(s.encode("utf-8")).hexdigest()


def decode(body):
    """(username, password) or None for a reject."""
    if body is None:
        return None
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    if not isinstance(obj, dict) or set(obj) - FIELDS:
        return None
    out = {}
    for k, v in obj.items():
        if isinstance(v, bool) or not isinstance(v, (str, int, float, type(None))):
            return None
        out[k] = v if isinstance(v, str) or v is None else str(v)
    if out.get("username") is None or out.get("userPwd") is None:
        return None
    return out["username"], out["userPwd"]


def model(requests: pd.DataFrame, accounts: pd.DataFrame, service: bool):
    """Answers per seq: (action, code, uid) handling requests in seq order."""
    users = [(int(r.uid), r.username, r.user_pwd) for r in accounts.itertuples()]
    next_uid = max(u[0] for u in users)
    answers = {}
    for r in requests.sort_values("seq").itertuples():
        if r.action in ("login", "regist"):
            dec = decode(r.body)
            if dec is None:
                continue
            name, pwd = _strip(dec[0]), _strip(dec[1])
            matches = sorted(u for u in users if u[1] == name)
            if r.action == "login":
                if not matches:
                    answers[r.seq] = ("login", 501, None)
                elif matches[0][2] == _md5(pwd):
                    answers[r.seq] = ("login", 200, matches[0][0])
                else:
                    answers[r.seq] = ("login", 503, None)
            else:
                if matches:
                    answers[r.seq] = ("regist", 505, None)
                else:
                    next_uid += 1
                    answers[r.seq] = ("regist", 200, next_uid)
                    if service:
                        users.append((next_uid, name, _md5(pwd)))
                    else:
                        users.append((next_uid, name, _md5(pwd)))
        elif r.action == "checkUsernameUsed" and r.username_param is not None:
            taken = any(u[1] == r.username_param for u in users)
            answers[r.seq] = ("checkUsernameUsed", 505 if taken else 200, None)
    return answers


def _naive_utc(value) -> pd.Timestamp:
    ts = pd.Timestamp(value)
    return ts if ts.tzinfo is None else ts.tz_convert("UTC").tz_localize(None)


def _folder(data_root, name):
    return f"{data_root}/{name}"


def test_a_busy_name_is_split_over_tasks(spark):
    names = spark.range(2000).select(F.concat(F.lit("n"), "id").alias("name"), F.col("id").alias("uid"))
    rows = spark.range(200_000).select(F.when(F.col("id") % 3 == 0, F.concat(F.lit("n"), F.col("id") % 2000)).otherwise(F.lit("n7")).alias("name"), F.uuid().alias("body"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "400k"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = shared_lookup(rows.repartition(6), names, ["name"])
        assert len(joined.collect()) == 200_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
