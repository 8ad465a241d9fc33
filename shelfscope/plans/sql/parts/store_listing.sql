struct_pack(
    app := (record ->> 'name'),
    category := (record ->> 'category'),
    rating := coalesce({{number: (record ->> 'rating')}}, 0),
    reviews := coalesce({{number: (record ->> 'reviews')}}, 0),
    installs := (record ->> 'installs'),
    price := coalesce({{number: (record ->> 'price')}}, 0),
    app_type := CASE WHEN {{number: (record ->> 'price')}} > 0 THEN 'Paid' ELSE 'Free' END)
