"""Declared schemas of the warehouse tables and a reader that applies them.

Reading with a declared schema skips inference, fails loudly when a file drifts,
and lets Catalyst prune columns and push filters straight into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
_DATE, _TS = T.DateType(), T.TimestampType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "vehicles": _struct(
        ("vin_sk", _L), ("vin", _S), ("mdl_yr", _I), ("mdl_nm", _S), ("fctry_cd", _S), ("dest_cd", _S),
        ("trim_lvl", _S), ("af_off_date", _DATE), ("retail_sale_date", _DATE), ("sale_type", _S),
        ("dealer_cd", _S),
    ),
    "claims": _struct(
        ("clm_sk", _L), ("clm_version", _I), ("processed_ts", _TS), ("clm_no", _S), ("vin_sk", _L),
        ("ro_date", _DATE), ("ro_mileage", _I), ("dealer_cd", _S), ("fail_part_no", _S), ("camp_sk", _L),
        ("subl_01_cd", _S), ("subl_02_cd", _S), ("claim_amt", T.DecimalType(12, 2)), ("labor_hrs", _D),
        ("complaint_txt", _S), ("symp_class", _S),
    ),
    "replaced_parts": _struct(
        ("clm_sk", _L), ("repl_part_no", _S), ("repl_part_qty", _I), ("adj_part_qty", _I), ("vhcl_dest_cd", _S),
    ),
    "part_catalog": _struct(
        ("part_no", _S), ("shrt_part_no", _S), ("part_desc", _S), ("part_family", _S),
        ("unit_cost", T.DecimalType(10, 2)), ("supplier_cd", _S),
    ),
    "dealers": _struct(
        ("dealer_cd", _S), ("dealer_nm", _S), ("city", _S), ("state_cd", _S), ("zone_cd", _S), ("lat", _D),
        ("lon", _D), ("open_date", _DATE),
    ),
    "build_docs": _struct(
        ("vin_sk", _L),
        ("received_ts", _TS),
        (
            "doc",
            _struct(
                ("vin", _S), ("build_date", _S), ("year", _I), ("make", _S), ("model", _S), ("engineer_desc", _S),
                ("plant_name", _S), ("trim", _S),
                ("dealer", _struct(("country_code", _S))),
                (
                    "configuration",
                    _struct(("navigation", _struct(("capable", _B))), ("telematics", _struct(("capable", _B)))),
                ),
                (
                    "invoice",
                    _struct(
                        ("currency_code", _S),
                        ("orders", T.ArrayType(_struct(("order_code", _S), ("order_type", _S)), True)),
                        ("price", _struct(("msrp", _D))),
                    ),
                ),
                (
                    "features",
                    T.ArrayType(
                        _struct(("feature_code", _S), ("engineer_desc", _S), ("family_desc", _S), ("group_type", _S)),
                        True,
                    ),
                ),
            ),
        ),
    ),
    "life_tests": _struct(
        ("test_id", _L), ("rig_cd", _S), ("component", _S), ("test_plan", _S), ("unit_serial", _S),
        ("time_hrs", _D), ("status", _S), ("failure_mode", _S), ("start_ts", _TS),
    ),
    "plant_readings": _struct(
        ("reading_id", _L), ("plant_cd", _S), ("line_cd", _S), ("metric", _S), ("reading_ts", _TS),
        ("value", _D), ("arrival_ts", _TS),
    ),
    "complaint_feed": _struct(("msg_id", _L), ("received_ts", _TS), ("payload", _S)),
    "owner_ratings": _struct(
        ("rating_id", _L), ("owner_id", _L), ("item_key", _S), ("rating", _D), ("rated_ts", _TS),
    ),
    "bulletins": _struct(("bulletin_id", _L), ("published_ts", _TS), ("html", _S)),
    "sequence_files": _struct(("file_id", _L), ("file_nm", _S), ("content", _S)),
    "pages": _struct(("page_id", _L), ("url", _S), ("html", _S)),
    "documents": _struct(("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L)),
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(base_dir, name))
