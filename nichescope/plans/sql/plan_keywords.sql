SELECT plan_id, list_name, generate_subscripts(words, 1)::INTEGER AS word_no, unnest(words) AS keyword
FROM (
    SELECT plan_id, list_name, regexp_extract_all(text, '[^,\pZ\t-\r\x85]([^,]*[^,\pZ\t-\r\x85])?') AS words
    FROM collection_plans
    UNPIVOT (text FOR list_name IN (own_attributes, mainstream_attributes, skill_keywords, title_keywords))
)
