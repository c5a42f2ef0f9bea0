SELECT * EXCLUDE (raw, reject_reasons), reject_reasons = '' AS accepted, reject_reasons
FROM {{checked_lines}}
