"""Erasing users on request from the whole warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake import schemas as S
from reviewlake.operators.joins import skew_safe_join
from reviewlake.plans import jobs
from reviewlake.session import materialize
from reviewlake.sinks.tables import load_typed, refresh_table, remove_old_versions

_CORE_DDLS = {S.CORE_USERS: S.CORE_USERS_DDL, S.CORE_REVIEWS: S.CORE_REVIEWS_DDL}


def erase_users(spark: SparkSession, requests: DataFrame) -> dict[str, DataFrame]:
    """Remove all rows of the users in ``requests(user_id)`` from staging and core, and rebuild the marts; return the marts.

    The warehouse must have been filled by a full refresh.  Each table is written anew
    without the users and then switched, so a run that stopped is completed by running it
    again, and unknown users change nothing.  Versions that this process wrote earlier are
    deleted.  Those of other runs are left to whoever owns the storage: every folder beside
    the one a table shows is an older version.
    """
    ids = materialize(requests.select("user_id").distinct())  # read for each of the tables

    def without_users(name: str) -> DataFrame:
        rows = spark.table(name)
        left = skew_safe_join(rows, ids, "user_id", "left_anti").select(*rows.columns)
        return load_typed(left, name, _CORE_DDLS[name]) if name in _CORE_DDLS else refresh_table(left, name)

    kept = jobs.run_named({name: lambda name=name: without_users(name)
                           for name in (S.STG_USERS, S.CORE_USERS, S.STG_REVIEWS, S.CORE_REVIEWS)})
    for name in kept:
        remove_old_versions(spark, name, keep_previous=False)
    return jobs.build_marts(spark, {S.STG_GAMES: spark.table(S.STG_GAMES), **kept},
                            {name: spark.table(name) for name in (S.CORE_GAMES, S.CORE_METADATA)} | kept)
