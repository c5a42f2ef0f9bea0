SELECT * EXCLUDE (raw, reject_reasons)
FROM {{checked_lines}}
WHERE reject_reasons = ''
