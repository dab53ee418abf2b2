-- Routing and account numbers as digit strings.
SELECT row_no,
  CASE WHEN r = '' THEN NULL WHEN length(r) < 9 THEN lpad(r, 9, '0') ELSE r END AS routing,
  CASE WHEN a = '' THEN NULL ELSE a END AS account
FROM (SELECT row_no,
        regexp_replace(regexp_replace(trim(COALESCE(routing_number, '')), '\.0$', ''), '[^0-9]', '', 'g') AS r,
        regexp_replace(regexp_replace(trim(COALESCE(account_number, '')), '\.0$', ''), '[^0-9]', '', 'g') AS a
      FROM src_deposits) d
