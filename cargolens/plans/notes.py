"""Jobs over booking notes and record export."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from cargolens.operators import notes as NO
from cargolens.plans.common import load_shipments
from cargolens.session import work_dir
from cargolens.sources.tables import read_table


def extract_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return NO.extract_shipments(read_table(spark, data_dir, "shipment_notes"), load_shipments(spark, data_dir))


def records_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the cleaned shipments as JSON-lines files, packed by gzip, and return (order_id, record)."""
    return _export(spark, data_dir, output_dir)[0]


def records_import(spark: SparkSession, data_dir: str, records_dir: str | None = None) -> DataFrame:
    """Shipments read back from JSON-lines files, by default from a fresh export."""
    records_dir = records_dir or _export(spark, data_dir)[1]
    return NO.read_records(spark.read.text(records_dir, lineSep="\n").withColumnRenamed("value", "record"))


def _export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> tuple[DataFrame, str]:
    recs = NO.records(load_shipments(spark, data_dir))
    # a caller's folder is never replaced; the default one under the shared folder is ours
    mode = "errorifexists" if output_dir else "overwrite"
    target = output_dir or work_dir(spark, "records", hashlib.sha1(data_dir.encode()).hexdigest()[:12])
    recs.select("record").write.mode(mode).text(target, compression="gzip")
    return recs, target
