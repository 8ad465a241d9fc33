struct_pack(
    row_count := count(*),
    impressions := coalesce(sum(impressions), 0),
    clicks := coalesce(sum(clicks), 0),
    installs := coalesce(sum(installs), 0),
    signups := coalesce(sum(signups), 0),
    first_purchase := coalesce(sum(first_purchase), 0),
    repeat_purchase := coalesce(sum(repeat_purchase), 0),
    spend_usd := coalesce(sum(spend_usd), 0),
    revenue_usd := coalesce(sum(revenue_usd), 0))
