-- Each projected day's trays and breads at 275 and at 300 dollars a tray.
-- uses: current_projections
SELECT
    store_id, business_date, tray_value,
    ceil(am / tray_value)::BIGINT AS am_trays,
    ceil(pm / tray_value * 0.5)::BIGINT AS pm_trays,
    12 * (am_trays + pm_trays) AS projected_breads
FROM (SELECT *, unnest([275, 300]) AS tray_value FROM current_projections)
