SELECT DISTINCT seo_category FROM campaigns WHERE seo_category IS NOT NULL
