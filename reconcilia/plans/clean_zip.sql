-- ZIP codes in both audit modes.
SELECT 'src_positions' AS table_name, row_no, CASE WHEN (CASE WHEN (primary_address_zip_postal_code IS NULL OR trim(primary_address_zip_postal_code) = '' OR lower(trim(primary_address_zip_postal_code)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(primary_address_zip_postal_code), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(primary_address_zip_postal_code), '\.0$', ''), '[^0-9]', '', 'g') END) IS NULL THEN NULL WHEN length((CASE WHEN (primary_address_zip_postal_code IS NULL OR trim(primary_address_zip_postal_code) = '' OR lower(trim(primary_address_zip_postal_code)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(primary_address_zip_postal_code), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(primary_address_zip_postal_code), '\.0$', ''), '[^0-9]', '', 'g') END)) < 5 THEN lpad((CASE WHEN (primary_address_zip_postal_code IS NULL OR trim(primary_address_zip_postal_code) = '' OR lower(trim(primary_address_zip_postal_code)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(primary_address_zip_postal_code), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(primary_address_zip_postal_code), '\.0$', ''), '[^0-9]', '', 'g') END), 5, '0') ELSE left((CASE WHEN (primary_address_zip_postal_code IS NULL OR trim(primary_address_zip_postal_code) = '' OR lower(trim(primary_address_zip_postal_code)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(primary_address_zip_postal_code), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(primary_address_zip_postal_code), '\.0$', ''), '[^0-9]', '', 'g') END), 5) END AS zip5, (CASE WHEN (CASE WHEN (primary_address_zip_postal_code IS NULL OR trim(primary_address_zip_postal_code) = '' OR lower(trim(primary_address_zip_postal_code)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(primary_address_zip_postal_code), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(primary_address_zip_postal_code), '\.0$', ''), '[^0-9]', '', 'g') END) IS NULL THEN NULL WHEN regexp_replace((CASE WHEN (primary_address_zip_postal_code IS NULL OR trim(primary_address_zip_postal_code) = '' OR lower(trim(primary_address_zip_postal_code)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(primary_address_zip_postal_code), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(primary_address_zip_postal_code), '\.0$', ''), '[^0-9]', '', 'g') END), '^0+', '') = '' THEN '0' ELSE regexp_replace((CASE WHEN (primary_address_zip_postal_code IS NULL OR trim(primary_address_zip_postal_code) = '' OR lower(trim(primary_address_zip_postal_code)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(primary_address_zip_postal_code), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(primary_address_zip_postal_code), '\.0$', ''), '[^0-9]', '', 'g') END), '^0+', '') END) AS zip_plain FROM src_positions
UNION ALL
SELECT 'tgt_census' AS table_name, row_no, CASE WHEN (CASE WHEN (zip IS NULL OR trim(zip) = '' OR lower(trim(zip)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(zip), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(zip), '\.0$', ''), '[^0-9]', '', 'g') END) IS NULL THEN NULL WHEN length((CASE WHEN (zip IS NULL OR trim(zip) = '' OR lower(trim(zip)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(zip), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(zip), '\.0$', ''), '[^0-9]', '', 'g') END)) < 5 THEN lpad((CASE WHEN (zip IS NULL OR trim(zip) = '' OR lower(trim(zip)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(zip), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(zip), '\.0$', ''), '[^0-9]', '', 'g') END), 5, '0') ELSE left((CASE WHEN (zip IS NULL OR trim(zip) = '' OR lower(trim(zip)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(zip), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(zip), '\.0$', ''), '[^0-9]', '', 'g') END), 5) END AS zip5, (CASE WHEN (CASE WHEN (zip IS NULL OR trim(zip) = '' OR lower(trim(zip)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(zip), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(zip), '\.0$', ''), '[^0-9]', '', 'g') END) IS NULL THEN NULL WHEN regexp_replace((CASE WHEN (zip IS NULL OR trim(zip) = '' OR lower(trim(zip)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(zip), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(zip), '\.0$', ''), '[^0-9]', '', 'g') END), '^0+', '') = '' THEN '0' ELSE regexp_replace((CASE WHEN (zip IS NULL OR trim(zip) = '' OR lower(trim(zip)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(zip), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(zip), '\.0$', ''), '[^0-9]', '', 'g') END), '^0+', '') END) AS zip_plain FROM tgt_census
