WITH known AS (
    SELECT unnest([code, upper(name)]) AS label, code FROM us_states
    UNION ALL
    VALUES ('WASHINGTON DC', 'DC'), ('LOUSIANA', 'LA')
), written AS (
    SELECT cells[1] AS state_name_raw, cells[2] AS state_abbrev_raw, count(*) AS row_count
    FROM phase_rows
    WHERE row_no >= 4 AND cells[1] IS NOT NULL
    GROUP BY ALL
)
SELECT state_name_raw, state_abbrev_raw, coalesce(a.code, n.code) AS state,
       CASE WHEN a.code IS NOT NULL THEN 'abbrev' WHEN n.code IS NOT NULL THEN 'name' END AS resolved_by, row_count
FROM written
LEFT JOIN known AS a ON a.label = squeeze(translate(upper(reveal(state_abbrev_raw)), '.,', ''))
LEFT JOIN known AS n ON n.label = squeeze(translate(upper(reveal(state_name_raw)), '.,', ''))
