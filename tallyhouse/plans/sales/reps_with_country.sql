SELECT rep.id AS sales_rep_id, rep.name, rep.region_id, region.name AS country
FROM sales_reps rep JOIN sales_regions region ON region.id = rep.region_id
