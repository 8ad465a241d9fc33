SELECT *,
       {{installs_digits: installs_text}} AS light_value,
       {{installs_strict: installs_text}} AS strict_value,
       {{expand_count: installs_text}} AS dashboard_value,
       coalesce(light_value = strict_value AND strict_value = dashboard_value, false) AS agree
FROM (SELECT installs AS installs_text, count(*) AS row_count FROM play_listings GROUP BY installs)
WHERE installs_text IS NOT NULL
