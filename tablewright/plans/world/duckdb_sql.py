"""DuckDB reference queries that produce the expected results for the population tests."""

from tablewright.plans.duckdb_sql import percent_sql, snapshots_sql, times, versions


def _city_shares_query(cities_sql: str) -> str:
    """Return SQL for each city's population share and rank at each snapshot time ``t``."""
    return f"""
        SELECT t, city_id, concat(country_name, '|', city_name) AS id, country_name, city_name,
            {percent_sql("city.population", "country.population")} AS perc_of_country_pop,
            rank() OVER (PARTITION BY t, country_name ORDER BY city.population DESC NULLS FIRST)
                AS city_rank_in_country
        FROM ({cities_sql}) city JOIN world_countries country ON countrycode = code"""


def _city_share_snapshots_query(*snapshot_dates: str) -> str:
    value_columns = "city_name, countrycode, population"
    return _city_shares_query(
        snapshots_sql("world_cities", "city_id", value_columns, times(*snapshot_dates))
    )


_SPEAKERS = "round(sum(population::DECIMAL(20,0) * percentage) * 0.01)::BIGINT"

LANGUAGE_SPEAKERS = f"""
    SELECT language_name, {_SPEAKERS} AS amount
    FROM world_languages JOIN world_countries ON countrycode = code GROUP BY language_name"""

OFFICIAL_SPEAKERS_BY_CONTINENT = f"""
    SELECT continent, isofficial, {_SPEAKERS} AS amount
    FROM world_languages JOIN world_countries ON countrycode = code
    GROUP BY continent, isofficial"""

CITY_POPULATION_SHARE = f"""
    SELECT * EXCLUDE (t) FROM ({_city_shares_query("SELECT 0 AS t, * FROM world_cities")})"""

LARGEST_CITY_PER_COUNTRY = f"""
    SELECT city_id, country_name, city_name FROM ({CITY_POPULATION_SHARE})
    WHERE city_rank_in_country = 1"""

_SHARE_VERSIONS = versions(
    _city_share_snapshots_query("2024-01-01", "2024-07-01", "2025-01-01"),
    "id",
    ["perc_of_country_pop", "city_rank_in_country"],
)

CITY_POPULATION_HISTORY = f"""
    SELECT id, country_name, city_name, perc_of_country_pop, city_rank_in_country,
        md5(concat(id, '|', valid_from)) AS version_id, updated_at, valid_from, valid_to
    FROM ({_SHARE_VERSIONS})"""

CITY_RANK_CHANGES = f"""
    SELECT city_id, IF(n.id IS NULL, o.country_name, n.country_name) AS country_name,
        IF(n.id IS NULL, o.city_name, n.city_name) AS city_name,
        o.city_rank_in_country AS old_rank, n.city_rank_in_country AS new_rank,
        CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed'
            WHEN new_rank < old_rank THEN 'up' ELSE 'down' END AS movement
    FROM ({CITY_POPULATION_SHARE}) o FULL JOIN ({_city_share_snapshots_query("infinity")}) n USING (city_id)
    WHERE old_rank IS DISTINCT FROM new_rank"""

COUNTRY_SUMMARY = f"""
    SELECT code, country_name, city_count, city_population,
        {percent_sql("city_population", "population")} AS urban_perc, language_count, main_language
    FROM (
        SELECT *,
            (SELECT count(*) FROM world_cities WHERE countrycode = code) AS city_count,
            (SELECT coalesce(sum(c.population), 0)::BIGINT FROM world_cities c
                WHERE countrycode = code) AS city_population,
            (SELECT count(*) FROM world_languages WHERE countrycode = code) AS language_count,
            (SELECT language_name FROM world_languages
                WHERE countrycode = code AND percentage IS NOT NULL
                ORDER BY percentage DESC, language_name LIMIT 1) AS main_language
        FROM world_countries)"""

CITIES_WITH_COUNTRIES = """
    SELECT countrycode, city_id, city_name, district, city.population, country_name, continent,
        country.population AS population_of_country
    FROM world_cities city LEFT JOIN world_countries country ON countrycode = code"""

AMBIGUOUS_CITY_KEYS = f"""
    SELECT id, count(*) AS city_count FROM ({CITY_POPULATION_SHARE})
    GROUP BY id HAVING count(*) > 1"""

DISTRICT_POPULATION_SHARE = f"""
    SELECT countrycode, district, sum(city.population)::BIGINT AS city_population,
        {percent_sql("sum(city.population)", "min(country.population)")} AS perc_of_country_pop
    FROM world_cities city JOIN world_countries country ON countrycode = code
    GROUP BY countrycode, district"""

LANGUAGE_RANKS = """
    SELECT *, rank() OVER (PARTITION BY countrycode ORDER BY percentage DESC NULLS FIRST)
        AS language_rank
    FROM world_languages"""

LARGEST_CITY_PER_DISTRICT = """
    SELECT * FROM world_cities
    WINDOW w AS (PARTITION BY countrycode, district ORDER BY population DESC NULLS FIRST)
    QUALIFY rank() OVER w = 1"""
