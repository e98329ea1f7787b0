WITH counted AS (
    SELECT *
    FROM valid_loads
    QUALIFY row_number() OVER (PARTITION BY id, loaded_at ORDER BY load_no DESC, row_no DESC) = 1
),
changes AS (
    SELECT *
    FROM counted
    WINDOW history AS (PARTITION BY id ORDER BY loaded_at)
    QUALIFY name IS DISTINCT FROM lag(name) OVER history
         OR description IS DISTINCT FROM lag(description) OVER history
)
SELECT id, (row_number() OVER history)::INTEGER AS version, name, description,
       loaded_at AS valid_from, lead(loaded_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY id ORDER BY loaded_at)
