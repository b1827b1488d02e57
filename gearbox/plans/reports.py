"""Reports that users write themselves: SQL with named values, and aggregates of their own."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearbox.operators.udfs import aggregate_custom
from gearbox.plans.common import current_claims, table
from gearbox.session import configure

# Claims and their cost per state of the repairing dealer, for one model and period.
STATE_COSTS = """
WITH current AS (
  SELECT clm_sk, max_by(struct(vin_sk, ro_date, dealer_cd, claim_amt), clm_version) AS c FROM claims GROUP BY clm_sk
)
SELECT d.state_cd, count(*) AS claims, sum(c.claim_amt) AS claim_amt
FROM current
JOIN vehicles v ON v.vin_sk = c.vin_sk AND upper(trim(v.mdl_nm)) = :model
LEFT JOIN dealers d ON d.dealer_cd = c.dealer_cd
WHERE c.ro_date BETWEEN :from_date AND :to_date
GROUP BY d.state_cd
"""
STATE_COSTS_VALUES = {"model": "ALDER", "from_date": dt.date(2016, 1, 1), "to_date": dt.date(2016, 12, 31)}


def sql_report(spark: SparkSession, base_dir: str, query: str = STATE_COSTS, values: Mapping[str, Any] = STATE_COSTS_VALUES,
               tables: Sequence[str] = ("claims", "vehicles", "dealers")) -> DataFrame:
    """Rows of a SQL text over the named tables.

    A marker ``:name`` stands for ``values[name]``, which is bound as a value and never read as
    SQL; a marker without a value is an error.  The tables are views of a session of their own,
    so reports can't change each other's names.
    """
    session = configure(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    for name in tables:
        table(session, base_dir, name).createOrReplaceTempView(name)
    return session.sql(query, args=dict(values))


def _part(amounts: pd.Series) -> tuple[int, float]:
    return len(amounts), float(amounts.sum())


def _merge(parts: list[tuple[int, float]]) -> tuple[int, float]:
    return sum(n for n, _ in parts), sum(total for _, total in parts)


def user_aggregate_report(spark: SparkSession, base_dir: str, source: DataFrame | None = None, by: Sequence[str] = ("fail_part_no",),
                          value: str = "claim_amt", functions: tuple[Callable, Callable, Callable] | None = None) -> DataFrame:
    """One value per group by an aggregate that the user supplies as three functions (see
    ``aggregate_custom``).  By default what each failed part adds to the spread of claim
    amounts: its number of amounts times the squared distance of their mean from the mean of all.
    """
    if source is None:
        source = current_claims(table(spark, base_dir, "claims").select("clm_sk", "clm_version", "fail_part_no", "claim_amt"))
    if functions is None:
        mean = source.agg(F.avg(F.col(value).cast("double"))).first()[0]
        functions = _part, _merge, lambda part: part[0] * (part[1] / part[0] - mean) ** 2 if part[0] else None
    return aggregate_custom(source, by, value, *functions)
