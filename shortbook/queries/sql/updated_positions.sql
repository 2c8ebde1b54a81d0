-- The stored panel together with the days that an update adds.
-- uses: position_panel_update
SELECT * FROM position_panel_update
UNION ALL
SELECT position_date, holder, isin, position_pct, covering, increase FROM stored_positions
