-- Each employee's best source position by status tier, location, license and dates.
WITH p AS (
  SELECT CASE WHEN associate_id IS NULL OR trim(replace(associate_id, chr(160), ' ')) = '' OR lower(trim(replace(associate_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(associate_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity, row_no,
         CASE WHEN lower(trim(position_status)) = 'active' THEN 1
              WHEN lower(trim(position_status)) = 'terminated' THEN 2 ELSE 3 END AS tier,
         CASE WHEN (work_location_description IS NULL OR trim(work_location_description) = '' OR lower(trim(work_location_description)) IN ('nan','none','null')) THEN 1 ELSE 0 END AS loc_rank,
         CASE WHEN (license_certification_id IS NULL OR trim(license_certification_id) = '' OR lower(trim(license_certification_id)) IN ('nan','none','null')) THEN 1 ELSE 0 END AS lic_rank,
         (CASE WHEN (position_start_date IS NULL OR trim(position_start_date) = '' OR lower(trim(position_start_date)) IN ('nan','none','null')) THEN NULL ELSE COALESCE(CASE WHEN regexp_full_match(regexp_replace(trim(position_start_date), '[ T].*$', ''), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(regexp_replace(trim(position_start_date), '[ T].*$', ''), '%Y-%m-%d') END, CASE WHEN regexp_full_match(regexp_replace(trim(position_start_date), '[ T].*$', ''), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(regexp_replace(trim(position_start_date), '[ T].*$', ''), '%m/%d/%Y') END, CASE WHEN regexp_full_match(regexp_replace(trim(position_start_date), '[ T].*$', ''), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(regexp_replace(trim(position_start_date), '[ T].*$', ''), '%m-%d-%Y') END, CASE WHEN regexp_full_match(regexp_replace(trim(position_start_date), '[ T].*$', ''), '\d{4}/\d{1,2}/\d{1,2}') THEN try_strptime(regexp_replace(trim(position_start_date), '[ T].*$', ''), '%Y/%m/%d') END, CASE WHEN regexp_full_match(regexp_replace(trim(position_start_date), '[ T].*$', ''), '\d{8}') THEN try_strptime(regexp_replace(trim(position_start_date), '[ T].*$', ''), '%Y%m%d') END, CASE WHEN regexp_full_match(regexp_replace(trim(position_start_date), '\s.*$', ''), '\d{1,2}-[A-Za-z]{3}-\d{4}') THEN try_strptime(regexp_replace(trim(position_start_date), '\s.*$', ''), '%d-%b-%Y') END, CASE WHEN regexp_full_match(regexp_replace(regexp_extract(trim(position_start_date), '^([A-Za-z]{3} [0-9]{1,2}, ?[0-9]{4})', 1), ', ?', ' '), '[A-Za-z]{3} \d{1,2} \d{4}') THEN try_strptime(regexp_replace(regexp_extract(trim(position_start_date), '^([A-Za-z]{3} [0-9]{1,2}, ?[0-9]{4})', 1), ', ?', ' '), '%b %d %Y') END) END) AS start_d, (CASE WHEN (termination_date IS NULL OR trim(termination_date) = '' OR lower(trim(termination_date)) IN ('nan','none','null')) THEN NULL ELSE COALESCE(CASE WHEN regexp_full_match(regexp_replace(trim(termination_date), '[ T].*$', ''), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(regexp_replace(trim(termination_date), '[ T].*$', ''), '%Y-%m-%d') END, CASE WHEN regexp_full_match(regexp_replace(trim(termination_date), '[ T].*$', ''), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(regexp_replace(trim(termination_date), '[ T].*$', ''), '%m/%d/%Y') END, CASE WHEN regexp_full_match(regexp_replace(trim(termination_date), '[ T].*$', ''), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(regexp_replace(trim(termination_date), '[ T].*$', ''), '%m-%d-%Y') END, CASE WHEN regexp_full_match(regexp_replace(trim(termination_date), '[ T].*$', ''), '\d{4}/\d{1,2}/\d{1,2}') THEN try_strptime(regexp_replace(trim(termination_date), '[ T].*$', ''), '%Y/%m/%d') END, CASE WHEN regexp_full_match(regexp_replace(trim(termination_date), '[ T].*$', ''), '\d{8}') THEN try_strptime(regexp_replace(trim(termination_date), '[ T].*$', ''), '%Y%m%d') END, CASE WHEN regexp_full_match(regexp_replace(trim(termination_date), '\s.*$', ''), '\d{1,2}-[A-Za-z]{3}-\d{4}') THEN try_strptime(regexp_replace(trim(termination_date), '\s.*$', ''), '%d-%b-%Y') END, CASE WHEN regexp_full_match(regexp_replace(regexp_extract(trim(termination_date), '^([A-Za-z]{3} [0-9]{1,2}, ?[0-9]{4})', 1), ', ?', ' '), '[A-Za-z]{3} \d{1,2} \d{4}') THEN try_strptime(regexp_replace(regexp_extract(trim(termination_date), '^([A-Za-z]{3} [0-9]{1,2}, ?[0-9]{4})', 1), ', ?', ' '), '%b %d %Y') END) END) AS term_d,
         (termination_date IS NULL OR trim(termination_date) = '' OR lower(trim(termination_date)) IN ('nan','none','null')) AS term_blank
  FROM src_positions
),
g AS (SELECT entity, min(tier) AS best, bool_or(tier = 2 AND term_blank) AND bool_or(tier = 2 AND NOT term_blank) AS mixed
      FROM p WHERE entity IS NOT NULL GROUP BY entity)
SELECT entity, row_no, CAST(tier AS INTEGER) AS tier FROM (
  SELECT p.*, row_number() OVER (PARTITION BY p.entity ORDER BY
           CASE WHEN p.tier = 1 THEN p.loc_rank ELSE 0 END, p.lic_rank,
           CASE WHEN p.tier = 2 AND NOT g.mixed THEN p.term_d ELSE p.start_d END DESC NULLS LAST, p.row_no) AS rn
  FROM p JOIN g ON p.entity = g.entity AND p.tier = g.best) r
WHERE rn = 1
