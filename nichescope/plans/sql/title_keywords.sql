SELECT DISTINCT list_name, lower(keyword) AS keyword FROM keyword_rules WHERE keyword <> ''
