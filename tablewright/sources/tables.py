"""Source table schemas, and readers for sources in a directory, the catalog or a database."""

from __future__ import annotations

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.sources.database import DatabaseTable

# A job's ``data_dir`` is either a directory of ``<name>.parquet`` datasets, or a mapping from each
# source name to a catalog table name or a database table.
Sources = str | Mapping[str, str | DatabaseTable]

SOURCE_SCHEMAS = {
    "store_orders": """orderid bigint, orderdate date, customerid bigint, netamount decimal(12,2),
        tax decimal(12,2), totalamount decimal(12,2), entered_at timestamp_ntz""",
    "store_customers": """customerid bigint, firstname string, lastname string, city string,
        country string, email string, creditcard string""",
    "source_edits": """edit_id bigint, edited_at timestamp_ntz, op string, customerid bigint,
        country string, creditcard string, city_id bigint, city_name string, countrycode string,
        population bigint""",
    "world_countries": "code string, country_name string, continent string, population bigint",
    "world_cities": """city_id bigint, city_name string, countrycode string, district string,
        population bigint""",
    "world_languages": """countrycode string, language_name string, isofficial boolean,
        percentage decimal(9,6)""",
    "phone_specs": """row_no bigint, id bigint, phone_id bigint, battery_power double, blue int,
        clock_speed double, dual_sim int, fc double, four_g int, int_memory double, m_dep double,
        mobile_wt double, n_cores double, pc double, px_height double, px_width double, ram double,
        sc_h double, sc_w double, talk_time double, three_g int, touch_screen int, wifi int,
        price_range bigint""",
    "phone_listings": """row_no bigint, id bigint, brand string, phone string,
        picture_url_small string, body_dimensions string, body_weight string,
        display_resolution string""",
    "price_ranges": "range_id bigint, min_price int, max_price int",
    "country_points": """line_no bigint, country_code string, latitude double, longitude double,
        country_name string, continent string""",
    "position_feed": "poll_id bigint, satellite_id bigint, landed_at timestamp_ntz, payload string",
    "crm_feed": "file_id bigint, line_no int, run_at timestamp_ntz, csv_line string",
    # Partner system tables, limited to what the warehouse loads use.
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_mktsegment string",
    "nation": "n_nationkey int, n_name string",
    "part": "p_partkey bigint, p_brand string, p_type string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "lineitem": """l_orderkey bigint, l_partkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_shipdate timestamp_ntz""",
}


class MissingSourceError(LookupError):
    """Raised when a declared source table or column is missing."""


def source_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def source_schema(name: str) -> StructType:
    return StructType.fromDDL(SOURCE_SCHEMAS[name])


def read_source(spark: SparkSession, data_dir: Sources, name: str) -> DataFrame:
    """Read a source table and conform it to its declared schema."""
    is_mapping = isinstance(data_dir, Mapping)
    location = data_dir.get(name) if is_mapping else source_path(data_dir, name)
    if location is None:
        raise MissingSourceError(f"No table is named for the source {name}.")
    label = location.name if isinstance(location, DatabaseTable) else location
    try:
        if isinstance(location, DatabaseTable):
            df = location.read(spark)
        else:
            df = spark.table(location) if is_mapping else spark.read.parquet(location)
    except (AnalysisException, Py4JJavaError) as error:
        raise MissingSourceError(f"Source {name} was not found at {label}.") from error
    schema = source_schema(name)
    actual_columns = {column.lower() for column in df.columns}
    missing_columns = [
        column for column in schema.names if column not in actual_columns
    ]
    if missing_columns:
        raise MissingSourceError(
            f"Source {name} at {label} lacks {', '.join(missing_columns)}."
        )
    return df.to(schema)


def read_sources(
    spark: SparkSession, data_dir: Sources, *names: str
) -> list[DataFrame]:
    return [read_source(spark, data_dir, name) for name in names]
