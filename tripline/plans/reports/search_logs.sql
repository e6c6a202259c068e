-- (ledger or gateway) and (timeout, refused or 503) and not basket.
SELECT log_level, log_type, message, log_ts
FROM (
    SELECT *, list_transform(regexp_extract_all(message, '[A-Za-z0-9]+'), lambda w: lower(w)) AS words
    FROM all_logs
)
WHERE list_has_any(words, ['ledger', 'gateway'])
  AND list_has_any(words, ['timeout', 'refused', '503'])
  AND NOT list_contains(words, 'basket')
