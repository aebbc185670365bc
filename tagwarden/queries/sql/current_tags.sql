SELECT upper(object_schema) AS object_schema, upper(object_name) AS object_name, upper(column_name) AS column_name,
    upper(tag_schema) AS tag_schema, upper(tag_name) AS tag_name,
    arg_max(tag_value, tag_seq) AS tag_value, arg_max(tag_level, tag_seq) AS tag_level, max(tag_seq) AS tag_seq
FROM column_tags
GROUP BY 1, 2, 3, 4, 5
