-- A correct star build violates none of its sixteen checks.
SELECT * FROM (VALUES
    ('dense:dim_postedDate', 0), ('dense:dim_postedTime', 0), ('dense:dim_titleStartDate', 0),
    ('dense:dim_titles', 0), ('dense:dim_akas', 0), ('dense:dim_names', 0), ('dense:fact_ratings', 0),
    ('resolves:fact_ratings.dim_title_id', 0), ('resolves:fact_ratings.dim_postedTime_id', 0),
    ('resolves:fact_ratings.dim_postedDate_id', 0), ('resolves:fact_ratings.dim_titleStartDate_id', 0),
    ('resolves:bridge_title_akas.dim_title_id', 0), ('resolves:bridge_title_akas.dim_akas_id', 0),
    ('resolves:bridge_title_names.dim_name_id', 0), ('resolves:bridge_title_names.dim_title_id', 0),
    ('fact_count', 0)) AS t("check", violations)
