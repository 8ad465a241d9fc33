SELECT seo_category, count(*) AS row_count FROM campaigns WHERE seo_category IS NOT NULL GROUP BY seo_category
