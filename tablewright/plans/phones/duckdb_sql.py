"""DuckDB reference queries that produce the expected results for the phone data tests."""

from itertools import combinations

from tablewright.plans.duckdb_sql import (
    aggregate_per_column_sql,
    percent_sql,
    strip_sql,
)
from tablewright.plans.phones.specs import MEASURES

_SPEC_COLUMNS = (
    """id phone_id battery_power blue clock_speed dual_sim fc four_g int_memory m_dep
    mobile_wt n_cores pc px_height px_width ram sc_h sc_w talk_time three_g touch_screen wifi
    price_range""".split()
)
_LISTING_COLUMNS = """id brand phone picture_url_small body_dimensions body_weight
    display_resolution""".split()


def _for_each_measure(template: str, separator: str = ", ") -> str:
    """Render the template for each measure, substituting its name for ``{m}``, and join them."""
    return separator.join(template.format(m=name) for name in MEASURES)


def _drop_outliers_sql(table: str) -> str:
    within_iqr_bounds = """{m} BETWEEN q_{m}[1] - 1.5 * (q_{m}[2] - q_{m}[1])
        AND q_{m}[2] + 1.5 * (q_{m}[2] - q_{m}[1])"""
    return f"""
        SELECT r.* FROM {table} r,
            (SELECT {_for_each_measure("quantile_cont({m}, [0.25, 0.75]) AS q_{m}")} FROM {table})
        WHERE {_for_each_measure(within_iqr_bounds, " AND ")}"""


def _profile_tables_sql(agg_template: str, position: tuple[str, ...] = ()) -> str:
    specs_query = aggregate_per_column_sql(
        f"({SPECS})", [*position, *_SPEC_COLUMNS], agg_template
    )
    listings_query = aggregate_per_column_sql(
        "phone_listings", [*position, *_LISTING_COLUMNS], agg_template
    )
    return f"""SELECT 'phone_specs' AS table_name, * FROM ({specs_query})
        UNION ALL SELECT 'phone_listings', * FROM ({listings_query})"""


def _dimension_sql(index: int) -> str:
    dimensions = "string_split(string_split(body_dimensions, 'mm')[1], ' x ')"
    return f"IF(len({dimensions}) >= 3, {strip_sql(f'{dimensions}[{index}]')}, NULL)"


def _grams_sql(expr: str) -> str:
    return strip_sql(f"string_split({expr}, 'g')[1]")


def _to_decimal_sql(expr: str) -> str:
    return rf"IF(regexp_full_match({expr}, '\d{{1,6}}(\.\d+)?'), {expr}, NULL)::DECIMAL(9,2)"


_DEDUP_COLUMNS = ", ".join(_SPEC_COLUMNS)
_NULL_COUNT = " + ".join(f"({name} IS NULL)::INT" for name in _SPEC_COLUMNS)
_BACKFILLED_RAM = "last_value(ram IGNORE NULLS) OVER (ORDER BY row_no DESC)"
_QUARTILES = """quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3"""
_DIMENSIONS = f"{_dimension_sql(1)} AS height, {_dimension_sql(2)} AS width, {_dimension_sql(3)} AS depth"
_NORMALIZED_WEIGHT = "replace(replace(body_weight, ',', '/'), '/ ', '//')"
_HAS_MULTIPLE_WEIGHTS = "regexp_matches(body_weight, '[/,]')"
_VARIANT_LABEL = r"regexp_extract_all(piece, '^[^g]*g[^(]*\(([^)]*)\)', 1)[1]"

# Parquet statistics exclude NaN, so DuckDB incorrectly assumes that isnan() is always false.
_NAN_TO_NULL = _for_each_measure("IF({m}::VARCHAR LIKE '%nan', NULL, {m}) AS {m}")

SPECS = f"SELECT * REPLACE ({_NAN_TO_NULL}) FROM phone_specs"

_UNPIVOTED_VALUES = f"""
    SELECT row_no, price_range, unnest([{_for_each_measure("'{m}'")}]) AS measure,
        unnest([{_for_each_measure("{m}")}]) AS value
    FROM ({SPECS})"""

_VALUES_WITH_IQR_BOUNDS = f"""
    SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM (
        SELECT measure, {_QUARTILES}
        FROM (SELECT unnest([{_for_each_measure("'{m}'")}]) AS measure) LEFT JOIN ({_UNPIVOTED_VALUES}) USING (measure)
        GROUP BY measure
    ) LEFT JOIN ({_UNPIVOTED_VALUES}) USING (measure)"""

DISTINCT_SPECS = f"""
    SELECT * FROM ({SPECS})
    QUALIFY row_number() OVER (PARTITION BY {_DEDUP_COLUMNS} ORDER BY row_no) = 1"""

_STAGE_NAMES = """read deduplicate fill_zero fill_backward fill_median drop_missing
    drop_outliers""".split()

_STAGE_CTES = f"""
    WITH "read" AS ({SPECS}),
    deduplicate AS MATERIALIZED ({DISTINCT_SPECS}),
    fill_zero AS (SELECT * REPLACE (coalesce(fc, 0) AS fc) FROM deduplicate),
    fill_backward AS MATERIALIZED (SELECT * REPLACE ({_BACKFILLED_RAM} AS ram) FROM fill_zero),
    fill_median AS (
        SELECT * REPLACE (
            coalesce(mobile_wt, (SELECT median(mobile_wt) FROM fill_backward)) AS mobile_wt)
        FROM fill_backward),
    drop_missing AS MATERIALIZED (SELECT * FROM fill_median WHERE {_NULL_COUNT} = 0),
    drop_outliers AS ({_drop_outliers_sql("drop_missing")})"""

_RENAMED_COLUMNS = "* RENAME (blue AS bluetooth, fc AS fc_megapixel, pc AS pc_megapixel, m_dep AS m_depth)"

CLEANED_SPECS = f"""
    {_STAGE_CTES} SELECT {_RENAMED_COLUMNS} FROM (
        SELECT row_no, {_for_each_measure("{m}")}, id, phone_id, blue, dual_sim, four_g, three_g, touch_screen,
            wifi, price_range
        FROM drop_outliers)"""

_STAGE_COUNTS = " UNION ALL ".join(
    f"""SELECT {stage_no} AS stage_no, '{stage}' AS stage, count(*) AS row_count,
        coalesce(sum({_NULL_COUNT}), 0)::BIGINT AS missing_values FROM "{stage}" """
    for stage_no, stage in enumerate(_STAGE_NAMES, start=1)
)

CLEANING_FUNNEL = f"""
    {_STAGE_CTES} SELECT stage_no, stage, row_count,
        lag(row_count, 1, row_count) OVER (ORDER BY stage_no) - row_count AS dropped_rows,
        missing_values
    FROM ({_STAGE_COUNTS})"""

DESCRIBED_LISTINGS = """
    SELECT * FROM phone_listings
    WHERE length(body_weight) > 10 AND length(display_resolution) > 20"""

LISTINGS_WITH_SEVERAL_WEIGHTS = (
    f"SELECT * FROM phone_listings WHERE {_HAS_MULTIPLE_WEIGHTS}"
)

_EXPLODED_WEIGHTS = f"""
    SELECT *, generate_subscripts(pieces, 1)::INT AS config_no, unnest(pieces) AS piece
    FROM (SELECT *, string_split({_NORMALIZED_WEIGHT}, '//') AS pieces FROM phone_listings)"""

NORMALIZED_LISTINGS = f"""
    SELECT row_no, config_no, id, brand, phone, body_dimensions, body_weight, display_resolution,
        coalesce(IF({_HAS_MULTIPLE_WEIGHTS}, {_VARIANT_LABEL}, NULL), 'Standard') AS config,
        {_grams_sql("piece")} AS weight, {_DIMENSIONS}
    FROM ({_EXPLODED_WEIGHTS}) SEMI JOIN ({DESCRIBED_LISTINGS}) USING (row_no)"""

ANALYSIS_TABLE = f"""
    SELECT row_no, config_no, s.* EXCLUDE (row_no), l.id AS listing_id,
        l.* EXCLUDE (row_no, config_no, id), min_price, max_price
    FROM ({CLEANED_SPECS}) s JOIN ({NORMALIZED_LISTINGS}) l USING (row_no)
    JOIN price_ranges ON range_id = price_range"""

TYPED_BODY_MEASURES = f"""
    SELECT *, weight_g + height_mm + width_mm + depth_mm IS NOT NULL AS is_complete FROM (
        SELECT row_no, {_to_decimal_sql(_grams_sql("body_weight"))} AS weight_g,
            {_to_decimal_sql(_dimension_sql(1))} AS height_mm,
            {_to_decimal_sql(_dimension_sql(2))} AS width_mm, {_to_decimal_sql(_dimension_sql(3))} AS depth_mm
        FROM phone_listings)"""

DISPLAY_RESOLUTIONS = r"""
    SELECT row_no,
        try_cast(regexp_extract(display_resolution, '(\d+) x \d+ pixels', 1) AS INT) AS px_width,
        try_cast(regexp_extract(display_resolution, '\d+ x (\d+) pixels', 1) AS INT) AS px_height,
        nullif(regexp_extract(display_resolution, '(\d+(\.\d+)?:\d+(\.\d+)?) ratio', 1), '')
            AS screen_ratio,
        try_cast(regexp_extract(display_resolution, '(\d+) ppi', 1) AS INT) AS ppi
    FROM phone_listings"""

JOIN_BY_PHONE_ID = """
    SELECT s.row_no, phone_id, l.row_no AS listing_row_no, coalesce(listings, 0) AS candidate_count,
        CASE WHEN l.row_no IS NULL THEN 'no_listing' WHEN l.row_no = s.row_no THEN 'same_position'
            ELSE 'other_position' END AS alignment,
        l.brand, l.phone, price_range, min_price, max_price
    FROM phone_specs s
    LEFT JOIN (
        SELECT id AS phone_id, count(*) AS listings, min(row_no) AS lowest
        FROM phone_listings GROUP BY id) USING (phone_id)
    LEFT JOIN phone_listings beside ON beside.row_no = s.row_no AND beside.id = phone_id
    LEFT JOIN phone_listings l ON l.row_no = coalesce(beside.row_no, lowest)
    LEFT JOIN price_ranges ON range_id = price_range"""

BRAND_PRICE_SUMMARY = f"""
    SELECT brand, price_range, min_price, max_price, count(*) AS phone_count,
        {percent_sql("count(*)", "sum(count(*)) OVER (PARTITION BY brand)")}::DECIMAL(4,1)
            AS perc_of_brand,
        median(ram) AS median_ram, avg(battery_power) AS mean_battery_power
    FROM ({SPECS}) JOIN price_ranges ON range_id = price_range JOIN (
        SELECT row_no, coalesce(nullif(lower({strip_sql("brand")}), ''), 'unknown') AS brand
        FROM phone_listings) USING (row_no)
    GROUP BY brand, price_range, min_price, max_price"""

NULL_PROFILE = _profile_tables_sql(
    """replace(replace(lower(typeof(min({c}))), 'integer', 'int'), 'varchar', 'string')
        AS data_type,
    count(*) AS row_count, count({c}) AS present_count, count(*) - count({c}) AS missing_count"""
)

_DISTINCT_COUNTS = _profile_tables_sql(
    """count(DISTINCT {c}) + (count(*) > count({c}))::INT AS distinct_count,
    count(*) > count({c}) AS has_missing"""
)

DISTINCT_COUNTS = f"SELECT * EXCLUDE (column_no) FROM ({_DISTINCT_COUNTS})"

# Expected inferred types after a CSV round trip, assuming no string column contains only numbers.
CSV_COLUMN_TYPES = _profile_tables_sql(
    """CASE WHEN count({c}) = 0 OR typeof(min({c})) = 'VARCHAR' THEN 'text'
        WHEN typeof(min({c})) = 'DOUBLE' THEN 'fraction' ELSE 'integer' END AS inferred_kind,
    count(*) AS row_count, count(nullif({c}::VARCHAR, '')) AS present_count,
    IF(inferred_kind = 'text', coalesce(sum(length({c}::VARCHAR)), 0), NULL)::BIGINT
        AS text_length""",
    position=("row_no",),
)

MEASURE_SUMMARY_STATS = f"""
    SELECT measure, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std,
        min(value) AS min_value, q1, median, q3, max(value) AS max_value
    FROM ({_VALUES_WITH_IQR_BOUNDS}) GROUP BY ALL"""

BOX_PLOT_STATS = f"""
    SELECT measure, q1, median, q3, q3 - q1 AS iqr,
        min(value) FILTER (value BETWEEN low AND high) AS whisker_low,
        max(value) FILTER (value BETWEEN low AND high) AS whisker_high,
        count(*) FILTER (value < low) AS outliers_low,
        count(*) FILTER (value > high) AS outliers_high
    FROM ({_VALUES_WITH_IQR_BOUNDS}) GROUP BY measure, q1, median, q3"""

OUTLIER_VALUES = f"""
    SELECT row_no, measure, value AS measured_value, IF(value < low, 'low', 'high') AS side,
        IF(value < low, low, high) AS fence
    FROM ({_VALUES_WITH_IQR_BOUNDS}) WHERE value NOT BETWEEN low AND high"""

QUARTILES_BY_PRICE_RANGE = f"""
    SELECT price_range, measure, count(*) AS value_count, {_QUARTILES}, q3 - q1 AS iqr
    FROM ({_UNPIVOTED_VALUES}) WHERE value IS NOT NULL GROUP BY price_range, measure"""

_PAIR_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS pair_count,
        IF(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM specs WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in combinations(sorted(MEASURES), 2)
)

MEASURE_CORRELATIONS = f"WITH specs AS MATERIALIZED ({SPECS}) {_PAIR_CORRELATIONS}"

DISTINCT_BRANDS = f"""
    SELECT {strip_sql("brand")} AS brand, count(*) AS listing_count
    FROM phone_listings WHERE brand IS NOT NULL GROUP BY 1"""

HEAD_ROWS = """
    SELECT (row_number() OVER (ORDER BY row_no))::INT AS place, * FROM phone_listings
    QUALIFY place <= 30"""

LOWEST_FRONT_CAMERAS = f"""
    SELECT (row_number() OVER (ORDER BY coalesce(fc, 0), row_no))::INT AS place, row_no, id,
        phone_id, coalesce(fc, 0) AS fc_megapixel
    FROM ({SPECS}) QUALIFY place <= 5"""

DUPLICATE_FLAGS = f"""
    SELECT row_no, row_no <> min(row_no) OVER w AS is_duplicate, min(row_no) OVER w AS first_row_no,
        count(*) OVER w AS copy_count
    FROM ({SPECS}) WINDOW w AS (PARTITION BY {_DEDUP_COLUMNS})"""

ROWS_MISSING_RAM = f"SELECT * FROM ({SPECS}) WHERE ram IS NULL"

FORWARD_BACKWARD_FILLS = f"""
    SELECT row_no, ram, last_value(ram IGNORE NULLS) OVER (ORDER BY row_no) AS ram_forward,
        {_BACKFILLED_RAM} AS ram_backward
    FROM ({SPECS})"""

MEAN_FILLS = f"""
    SELECT row_no, {_for_each_measure("coalesce({m}, avg({m}) OVER ()) AS {m}")},
        {_for_each_measure("({m} IS NULL AND count({m}) OVER () > 0)::INT", " + ")} AS filled_count
    FROM ({SPECS})"""

MEDIAN_FILLS_BY_PRICE_RANGE = f"""
    SELECT row_no, price_range,
        coalesce(mobile_wt, median(mobile_wt) OVER w, median(mobile_wt) OVER ()) AS mobile_wt,
        coalesce(ram, median(ram) OVER w, median(ram) OVER ()) AS ram
    FROM ({SPECS}) WINDOW w AS (PARTITION BY price_range)"""

_Z_SCORES = _for_each_measure("""IF(min({m}) OVER () < max({m}) OVER (),
        ({m} - avg({m}) OVER ()) / stddev_pop({m}) OVER (), {m} - {m}) AS {m}""")

STANDARDIZED_MEASURES = f"SELECT row_no, {_Z_SCORES} FROM ({SPECS})"

MEASURE_COLUMNS = f"SELECT row_no, {_for_each_measure('{m}')} FROM ({SPECS})"

PHONES_WITHOUT_OUTLIERS = f"""
    WITH complete AS (SELECT * FROM ({MEASURE_COLUMNS}) WHERE COLUMNS(*) IS NOT NULL)
    {_drop_outliers_sql("complete")}"""

STANDARDIZED_PHONES_WITHOUT_OUTLIERS = (
    f"SELECT row_no, {_Z_SCORES} FROM ({PHONES_WITHOUT_OUTLIERS})"
)

SPECS_WITH_READABLE_NAMES = f"SELECT {_RENAMED_COLUMNS} FROM ({SPECS})"

SPECS_MISSING_WEIGHT = f"SELECT * FROM ({SPECS}) WHERE mobile_wt IS NULL"

COMPLETE_SPECS = f"SELECT * FROM ({SPECS}) WHERE {_NULL_COUNT} = 0"

SPECS_WITH_ZERO_CAMERA = f"SELECT * REPLACE (coalesce(fc, 0) AS fc) FROM ({SPECS})"

SPECS_WITH_MEDIAN_WEIGHT = f"""
    SELECT * REPLACE (coalesce(mobile_wt, median(mobile_wt) OVER ()) AS mobile_wt) FROM ({SPECS})"""

SPECS_WITH_LISTED_WEIGHT = f"""
    SELECT row_no, coalesce(mobile_wt, weight_g) AS mobile_wt
    FROM ({SPECS}) LEFT JOIN ({TYPED_BODY_MEASURES}) USING (row_no)"""

SPECS_WITH_BACKFILLED_RAM = (
    f"SELECT * REPLACE ({_BACKFILLED_RAM} AS ram) FROM ({SPECS})"
)

SPECS_WITH_FORWARD_FILLED_RAM = f"""
    SELECT * REPLACE (
        last_value(ram IGNORE NULLS) OVER (PARTITION BY price_range ORDER BY row_no) AS ram)
    FROM ({SPECS})"""

SPECS_WITH_LISTINGS = f"""
    SELECT * FROM ({SPECS})
    JOIN (SELECT * RENAME (id AS id_of_listing) FROM phone_listings) USING (row_no)"""

SPECS_WITH_PRICES = f"""
    SELECT price_range, s.* EXCLUDE (price_range), min_price, max_price
    FROM ({SPECS}) s JOIN price_ranges ON range_id = price_range"""

LISTINGS = "SELECT * FROM phone_listings"

FIRST_WEIGHTS = (
    f"SELECT row_no, {_grams_sql('body_weight')} AS weight FROM phone_listings"
)

DELIMITED_WEIGHT_LISTS = (
    f"SELECT row_no, {_NORMALIZED_WEIGHT} AS body_weight FROM phone_listings"
)

EXPLODED_WEIGHTS = f"SELECT row_no, config_no, piece FROM ({_EXPLODED_WEIGHTS})"

CONFIGURATION_LABELS = f"""
    SELECT {_VARIANT_LABEL} AS config, count(*) AS piece_count
    FROM ({_EXPLODED_WEIGHTS}) WHERE {_HAS_MULTIPLE_WEIGHTS} GROUP BY 1"""

LISTING_DIMENSIONS = f"SELECT row_no, {_DIMENSIONS} FROM phone_listings"
