"""Plain SQL statement of the input schema check, for tests on DuckDB.

DuckDB reports its own type names; they are mapped to Spark's names
(VARCHAR to string, BIGINT to bigint, TIMESTAMP to timestamp_ntz, ...).
"""

from stageflow.sources.schemas import INPUT_TABLES, REQUIRED_COLUMNS

# The required columns of each input table with the Spark type name expected.
_EXPECTED = ",\n    ".join(
    f"('{t}', '{c}', '{dtype.simpleString()}')"
    for t in INPUT_TABLES for c, dtype in REQUIRED_COLUMNS[t]
)

CHECK_INPUT_SCHEMAS_SQL = f"""
WITH expected(table_name, column_name, expected_type) AS (VALUES
    {_EXPECTED}
),
found AS (
    SELECT table_name, column_name,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
                          WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date'
                          WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                          WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                          ELSE lower(data_type) END AS found_type
    FROM information_schema.columns
)
SELECT e.table_name, e.column_name, e.expected_type, f.found_type,
       COALESCE(f.found_type = e.expected_type
                OR (e.column_name = 'duration' AND f.found_type = 'double'), FALSE) AS ok
FROM expected e LEFT JOIN found f USING (table_name, column_name)
"""
