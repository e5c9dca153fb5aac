-- The clean rows of the decoded sheets.
WITH sheet_rows AS (SELECT DISTINCT sheet_id, row_idx, cells FROM raw_sheets),
cells AS (SELECT sheet_id, row_idx, unnest(cells) AS cell, generate_subscripts(cells, 1) AS col FROM sheet_rows),
layouts AS (
    SELECT sheet_id, list(DISTINCT col ORDER BY col) AS live, min(row_idx) AS first_row
    FROM cells
    WHERE cell IS NOT NULL
    GROUP BY sheet_id
),
judged AS (
    SELECT
        sheet_id,
        row_idx,
        coalesce(len(live), 0)::INT AS live_columns,
        cells[live[1]] AS region,
        cells[live[2]] AS figure,
        try_cast(figure AS DOUBLE) AS value,
        CASE
            WHEN list_count(cells) = 0 THEN 'empty'
            WHEN row_idx = first_row AND len(live) - list_count(cells) > len(live) / 2 THEN 'sparse'
            WHEN len(live) < 2 THEN 'narrow'
            WHEN region IS NULL THEN 'no key'
            WHEN figure IS NULL THEN 'no value'
            WHEN regexp_full_match(figure, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(value) THEN 'kept'
            ELSE 'bad number'
        END AS fate
    FROM sheet_rows LEFT JOIN layouts USING (sheet_id)
)
SELECT sheet_id, row_idx, region, value FROM judged WHERE fate = 'kept'
