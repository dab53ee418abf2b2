-- SSNs in both audit modes.
SELECT 'src_positions' AS table_name, row_no, CASE WHEN length((CASE WHEN (tax_id_ssn IS NULL OR trim(tax_id_ssn) = '' OR lower(trim(tax_id_ssn)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(tax_id_ssn), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(tax_id_ssn), '\.0$', ''), '[^0-9]', '', 'g') END)) < 9 THEN lpad((CASE WHEN (tax_id_ssn IS NULL OR trim(tax_id_ssn) = '' OR lower(trim(tax_id_ssn)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(tax_id_ssn), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(tax_id_ssn), '\.0$', ''), '[^0-9]', '', 'g') END), 9, '0') ELSE right((CASE WHEN (tax_id_ssn IS NULL OR trim(tax_id_ssn) = '' OR lower(trim(tax_id_ssn)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(tax_id_ssn), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(tax_id_ssn), '\.0$', ''), '[^0-9]', '', 'g') END), 9) END AS ssn_nine, (CASE WHEN (CASE WHEN (tax_id_ssn IS NULL OR trim(tax_id_ssn) = '' OR lower(trim(tax_id_ssn)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(tax_id_ssn), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(tax_id_ssn), '\.0$', ''), '[^0-9]', '', 'g') END) IS NULL THEN NULL WHEN regexp_replace((CASE WHEN (tax_id_ssn IS NULL OR trim(tax_id_ssn) = '' OR lower(trim(tax_id_ssn)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(tax_id_ssn), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(tax_id_ssn), '\.0$', ''), '[^0-9]', '', 'g') END), '^0+', '') = '' THEN '0' ELSE regexp_replace((CASE WHEN (tax_id_ssn IS NULL OR trim(tax_id_ssn) = '' OR lower(trim(tax_id_ssn)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(tax_id_ssn), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(tax_id_ssn), '\.0$', ''), '[^0-9]', '', 'g') END), '^0+', '') END) AS ssn_plain FROM src_positions
UNION ALL
SELECT 'tgt_census' AS table_name, row_no, CASE WHEN length((CASE WHEN (ssn IS NULL OR trim(ssn) = '' OR lower(trim(ssn)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(ssn), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(ssn), '\.0$', ''), '[^0-9]', '', 'g') END)) < 9 THEN lpad((CASE WHEN (ssn IS NULL OR trim(ssn) = '' OR lower(trim(ssn)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(ssn), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(ssn), '\.0$', ''), '[^0-9]', '', 'g') END), 9, '0') ELSE right((CASE WHEN (ssn IS NULL OR trim(ssn) = '' OR lower(trim(ssn)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(ssn), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(ssn), '\.0$', ''), '[^0-9]', '', 'g') END), 9) END AS ssn_nine, (CASE WHEN (CASE WHEN (ssn IS NULL OR trim(ssn) = '' OR lower(trim(ssn)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(ssn), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(ssn), '\.0$', ''), '[^0-9]', '', 'g') END) IS NULL THEN NULL WHEN regexp_replace((CASE WHEN (ssn IS NULL OR trim(ssn) = '' OR lower(trim(ssn)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(ssn), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(ssn), '\.0$', ''), '[^0-9]', '', 'g') END), '^0+', '') = '' THEN '0' ELSE regexp_replace((CASE WHEN (ssn IS NULL OR trim(ssn) = '' OR lower(trim(ssn)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(ssn), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(ssn), '\.0$', ''), '[^0-9]', '', 'g') END), '^0+', '') END) AS ssn_plain FROM tgt_census
