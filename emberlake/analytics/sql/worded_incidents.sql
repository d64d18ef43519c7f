SELECT *,
    list_distinct([lower(word) FOR word IN regexp_extract_all(description, '[\p{L}\p{N}]+')]) AS words
FROM ${silver_incidents}
