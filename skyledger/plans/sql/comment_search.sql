SELECT ts, device, message, len([word FOR word IN words IF word IN ('loop', 'lost')]) AS n_hits
FROM (SELECT *, [lower(word) FOR word IN regexp_extract_all(message, '[A-Za-z0-9]+')] AS words FROM comments)
WHERE list_has_all(words, ['loop', 'lost'])
