-- Code-to-label table from the filing-status dictionary text.
SELECT code, arg_max(label, pos) AS label FROM (
  SELECT trim(m[1]) AS code, trim(m[2]) AS label, pos FROM (
    SELECT unnest(regexp_extract_all(txt, '([A-Z0-9_]+)\("([^"]+)"\)', 0)) AS tok,
           generate_subscripts(regexp_extract_all(txt, '([A-Z0-9_]+)\("([^"]+)"\)', 0), 1) AS pos
    FROM (SELECT string_agg(target_name, chr(10) ORDER BY row_no) AS txt FROM mapping_sheets
          WHERE sheet = 'filing_code_text' AND target_name IS NOT NULL) t) u,
  LATERAL (SELECT regexp_extract(tok, '^([A-Z0-9_]+)\("([^"]+)"\)$', ['c', 'l']) AS r) v,
  LATERAL (SELECT [r.c, r.l] AS m) w
) x GROUP BY code
