SELECT * FROM (VALUES
    ('impressions', 1, 'Impressions'), ('clicks', 2, 'Clicks'), ('installs', 3, 'Installs'),
    ('signups', 4, 'Signups'), ('first_purchase', 5, 'First Purchase'), ('repeat_purchase', 6, 'Repeat Purchase'),
    ('spend_usd', 7, NULL), ('revenue_usd', 8, NULL)) AS measures(measure, measure_order, stage)
