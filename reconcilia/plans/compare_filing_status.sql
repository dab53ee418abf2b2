-- uses: pivot_withholding_last_nonblank, extract_filing_codes
-- Source filing-status text against decoded target codes.
WITH s AS (SELECT entity, arg_max_null(federal_filing_status, row_no) AS fed, arg_max_null(state_filing_status, row_no) AS st
           FROM (SELECT *, CASE WHEN associate_id IS NULL OR trim(replace(associate_id, chr(160), ' ')) = '' OR lower(trim(replace(associate_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(associate_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity FROM src_tax_setup) x WHERE entity IS NOT NULL GROUP BY entity),
pairs AS (
  SELECT s.entity, 'FIT_FILING_STATUS' AS field_key, s.fed AS sv, t.FIT_FILING_STATUS AS tv
  FROM s JOIN pivot_withholding_last_nonblank t ON s.entity = t.entity
  UNION ALL
  SELECT s.entity, 'SIT_FILING_STATUS', s.st, t.SIT_FILING_STATUS
  FROM s JOIN pivot_withholding_last_nonblank t ON s.entity = t.entity),
normed AS (
  SELECT p.entity, p.field_key,
         CASE WHEN (p.sv IS NULL OR trim(p.sv) = '' OR lower(trim(p.sv)) IN ('nan','none','null')) THEN '' ELSE COALESCE(NULLIF(trim(regexp_replace(lower((CASE WHEN (p.sv IS NULL OR trim(p.sv) = '' OR lower(trim(p.sv)) IN ('nan','none','null')) THEN NULL ELSE trim(p.sv) END)), '[^a-z0-9]+', ' ', 'g')), ''), '') END AS source_norm,
         CASE WHEN (COALESCE(c.label, p.tv) IS NULL OR trim(COALESCE(c.label, p.tv)) = '' OR lower(trim(COALESCE(c.label, p.tv))) IN ('nan','none','null')) THEN '' ELSE COALESCE(NULLIF(trim(regexp_replace(lower((CASE WHEN (COALESCE(c.label, p.tv) IS NULL OR trim(COALESCE(c.label, p.tv)) = '' OR lower(trim(COALESCE(c.label, p.tv))) IN ('nan','none','null')) THEN NULL ELSE trim(COALESCE(c.label, p.tv)) END)), '[^a-z0-9]+', ' ', 'g')), ''), '') END AS target_norm
  FROM pairs p LEFT JOIN extract_filing_codes c ON c.code = trim(p.tv))
SELECT entity, field_key, source_norm, target_norm,
  (source_norm = '' AND target_norm = '') OR (source_norm <> '' AND target_norm <> '' AND
   (source_norm = target_norm OR contains(source_norm, target_norm) OR contains(target_norm, source_norm))) AS match
FROM normed WHERE source_norm <> '' OR target_norm <> ''
