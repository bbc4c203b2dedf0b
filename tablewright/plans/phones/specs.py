"""Clean the numeric phone specs. ``row_no`` is a record's position in the source file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from tablewright.operators.duplicates import drop_duplicates_keep_first
from tablewright.operators.missing import fill_backward, fill_median, nan_to_null
from tablewright.operators.outliers import remove_outliers
from tablewright.session import checkpoint
from tablewright.sources.csv_records import read_csv_records
from tablewright.sources.files import write_csv
from tablewright.sources.tables import read_source, source_schema

MEASURES = (
    "battery_power",
    "clock_speed",
    "fc",
    "int_memory",
    "m_dep",
    "mobile_wt",
    "n_cores",
    "pc",
    "px_height",
    "px_width",
    "ram",
    "sc_h",
    "sc_w",
    "talk_time",
)
FLAG_COLUMNS = ("blue", "dual_sim", "four_g", "three_g", "touch_screen", "wifi")
CATEGORICAL_COLUMNS = ("id", "phone_id", *FLAG_COLUMNS, "price_range")

# Maps abbreviated source column names to their names in the cleaned table.
READABLE_NAMES = {
    "blue": "bluetooth",
    "fc": "fc_megapixel",
    "pc": "pc_megapixel",
    "m_dep": "m_depth",
}

CLEANED_SPECS_FOLDER = "cleaned_specs"


def read_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the phone specs, converting NaN to null."""
    return nan_to_null(read_source(spark, data_dir, "phone_specs"))


def build_cleaning_stages(specs: DataFrame) -> dict[str, DataFrame]:
    """Return the output of each cleaning stage, keyed by stage name in pipeline order.

    A null front camera value is treated as no front camera. RAM is backfilled from the next
    non-null value, and weight is imputed with the median. Rows with any other null are dropped.
    """
    normalized = nan_to_null(specs)
    deduplicated = checkpoint(drop_duplicates_keep_first(normalized, "row_no"))
    camera_filled = deduplicated.fillna({"fc": 0.0})
    ram_filled = _backfill_ram(camera_filled)
    weight_filled = fill_median(ram_filled, ["mobile_wt"])
    complete = weight_filled.dropna()
    return {
        "read": normalized,
        "deduplicate": deduplicated,
        "fill_zero": camera_filled,
        "fill_backward": ram_filled,
        "fill_median": weight_filled,
        "drop_missing": complete,
        "drop_outliers": remove_outliers(complete, MEASURES),
    }


def clean_specs(specs: DataFrame) -> DataFrame:
    """Run all cleaning stages and return unscaled rows, measures first, with readable names."""
    *_, cleaned = build_cleaning_stages(specs).values()
    return cleaned.select("row_no", *MEASURES, *CATEGORICAL_COLUMNS).withColumnsRenamed(
        READABLE_NAMES
    )


def clean_specs_files(
    spark: SparkSession, specs_path: str, output_dir: str
) -> DataFrame:
    """Clean the CSV files at ``specs_path`` and write CSV output to ``output_dir/cleaned_specs``.

    ``row_no`` is omitted from the output files but included in the returned DataFrame.
    """
    cleaned = clean_specs(
        read_csv_records(spark, specs_path, source_schema("phone_specs"))
    )
    write_csv(cleaned.drop("row_no"), f"{output_dir}/{CLEANED_SPECS_FOLDER}")
    return cleaned


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and null values remaining after each cleaning stage."""
    specs = read_source(spark, data_dir, "phone_specs")
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in specs.columns)
    stage_counts = (
        df.selectExpr(
            f"{stage_no} AS stage_no",
            f"'{stage}' AS stage",
            "count(*) AS row_count",
            f"ifnull(sum({null_count_sql}), 0) AS missing_values",
        )
        for stage_no, (stage, df) in enumerate(
            build_cleaning_stages(specs).items(), start=1
        )
    )
    dropped_count = lag("row_count").over(Window.orderBy("stage_no")) - col("row_count")
    return reduce(DataFrame.union, stage_counts).select(
        "stage_no",
        "stage",
        "row_count",
        coalesce(dropped_count, lit(0)).alias("dropped_rows"),
        "missing_values",
    )


def _backfill_ram(specs: DataFrame) -> DataFrame:
    """Backfill ``ram``. Only the few rows where it is null carry all columns through the sort."""
    is_ram_null = isnull("ram")
    projected = specs.select(
        "row_no", "ram", when(is_ram_null, struct("*")).alias("record")
    )
    filled = fill_backward(projected, ["ram"], ["row_no"]).where("record IS NOT NULL")
    records = filled.select(inline(array(col("record").withField("ram", col("ram")))))
    return specs.where(~is_ram_null).unionByName(checkpoint(records))
