"""DuckDB reference query for the profiling job with an exact result, using default parameters."""

APPROX_FREQUENT_SETTINGS = """
SELECT code, value_str, count(*) AS estimated_rows
FROM r_step_attribute WHERE code IS NOT NULL AND value_str IS NOT NULL
GROUP BY code, value_str
QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
"""
