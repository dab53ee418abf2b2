-- Phone numbers in the three audit modes.
SELECT 'src_positions' AS table_name, row_no, (CASE WHEN (personal_contact_personal_mobile IS NULL OR trim(personal_contact_personal_mobile) = '' OR lower(trim(personal_contact_personal_mobile)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(personal_contact_personal_mobile), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(personal_contact_personal_mobile), '\.0$', ''), '[^0-9]', '', 'g') END) AS phone_digits, (CASE WHEN (CASE WHEN length((CASE WHEN (personal_contact_personal_mobile IS NULL OR trim(personal_contact_personal_mobile) = '' OR lower(trim(personal_contact_personal_mobile)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(personal_contact_personal_mobile), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(personal_contact_personal_mobile), '\.0$', ''), '[^0-9]', '', 'g') END)) = 11 AND starts_with((CASE WHEN (personal_contact_personal_mobile IS NULL OR trim(personal_contact_personal_mobile) = '' OR lower(trim(personal_contact_personal_mobile)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(personal_contact_personal_mobile), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(personal_contact_personal_mobile), '\.0$', ''), '[^0-9]', '', 'g') END), '1') THEN substr((CASE WHEN (personal_contact_personal_mobile IS NULL OR trim(personal_contact_personal_mobile) = '' OR lower(trim(personal_contact_personal_mobile)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(personal_contact_personal_mobile), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(personal_contact_personal_mobile), '\.0$', ''), '[^0-9]', '', 'g') END), 2) ELSE (CASE WHEN (personal_contact_personal_mobile IS NULL OR trim(personal_contact_personal_mobile) = '' OR lower(trim(personal_contact_personal_mobile)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(personal_contact_personal_mobile), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(personal_contact_personal_mobile), '\.0$', ''), '[^0-9]', '', 'g') END) END) IS NULL THEN NULL WHEN regexp_replace((CASE WHEN length((CASE WHEN (personal_contact_personal_mobile IS NULL OR trim(personal_contact_personal_mobile) = '' OR lower(trim(personal_contact_personal_mobile)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(personal_contact_personal_mobile), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(personal_contact_personal_mobile), '\.0$', ''), '[^0-9]', '', 'g') END)) = 11 AND starts_with((CASE WHEN (personal_contact_personal_mobile IS NULL OR trim(personal_contact_personal_mobile) = '' OR lower(trim(personal_contact_personal_mobile)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(personal_contact_personal_mobile), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(personal_contact_personal_mobile), '\.0$', ''), '[^0-9]', '', 'g') END), '1') THEN substr((CASE WHEN (personal_contact_personal_mobile IS NULL OR trim(personal_contact_personal_mobile) = '' OR lower(trim(personal_contact_personal_mobile)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(personal_contact_personal_mobile), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(personal_contact_personal_mobile), '\.0$', ''), '[^0-9]', '', 'g') END), 2) ELSE (CASE WHEN (personal_contact_personal_mobile IS NULL OR trim(personal_contact_personal_mobile) = '' OR lower(trim(personal_contact_personal_mobile)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(personal_contact_personal_mobile), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(personal_contact_personal_mobile), '\.0$', ''), '[^0-9]', '', 'g') END) END), '^0+', '') = '' THEN '0' ELSE regexp_replace((CASE WHEN length((CASE WHEN (personal_contact_personal_mobile IS NULL OR trim(personal_contact_personal_mobile) = '' OR lower(trim(personal_contact_personal_mobile)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(personal_contact_personal_mobile), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(personal_contact_personal_mobile), '\.0$', ''), '[^0-9]', '', 'g') END)) = 11 AND starts_with((CASE WHEN (personal_contact_personal_mobile IS NULL OR trim(personal_contact_personal_mobile) = '' OR lower(trim(personal_contact_personal_mobile)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(personal_contact_personal_mobile), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(personal_contact_personal_mobile), '\.0$', ''), '[^0-9]', '', 'g') END), '1') THEN substr((CASE WHEN (personal_contact_personal_mobile IS NULL OR trim(personal_contact_personal_mobile) = '' OR lower(trim(personal_contact_personal_mobile)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(personal_contact_personal_mobile), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(personal_contact_personal_mobile), '\.0$', ''), '[^0-9]', '', 'g') END), 2) ELSE (CASE WHEN (personal_contact_personal_mobile IS NULL OR trim(personal_contact_personal_mobile) = '' OR lower(trim(personal_contact_personal_mobile)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(personal_contact_personal_mobile), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(personal_contact_personal_mobile), '\.0$', ''), '[^0-9]', '', 'g') END) END), '^0+', '') END) AS phone_national, CASE WHEN length((CASE WHEN (personal_contact_personal_mobile IS NULL OR trim(personal_contact_personal_mobile) = '' OR lower(trim(personal_contact_personal_mobile)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(personal_contact_personal_mobile), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(personal_contact_personal_mobile), '\.0$', ''), '[^0-9]', '', 'g') END)) > 10 THEN right((CASE WHEN (personal_contact_personal_mobile IS NULL OR trim(personal_contact_personal_mobile) = '' OR lower(trim(personal_contact_personal_mobile)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(personal_contact_personal_mobile), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(personal_contact_personal_mobile), '\.0$', ''), '[^0-9]', '', 'g') END), 10) ELSE (CASE WHEN (personal_contact_personal_mobile IS NULL OR trim(personal_contact_personal_mobile) = '' OR lower(trim(personal_contact_personal_mobile)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(personal_contact_personal_mobile), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(personal_contact_personal_mobile), '\.0$', ''), '[^0-9]', '', 'g') END) END AS phone_last10 FROM src_positions
UNION ALL
SELECT 'tgt_census' AS table_name, row_no, (CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END) AS phone_digits, (CASE WHEN (CASE WHEN length((CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END)) = 11 AND starts_with((CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END), '1') THEN substr((CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END), 2) ELSE (CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END) END) IS NULL THEN NULL WHEN regexp_replace((CASE WHEN length((CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END)) = 11 AND starts_with((CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END), '1') THEN substr((CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END), 2) ELSE (CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END) END), '^0+', '') = '' THEN '0' ELSE regexp_replace((CASE WHEN length((CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END)) = 11 AND starts_with((CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END), '1') THEN substr((CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END), 2) ELSE (CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END) END), '^0+', '') END) AS phone_national, CASE WHEN length((CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END)) > 10 THEN right((CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END), 10) ELSE (CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END) END AS phone_last10 FROM tgt_census
UNION ALL
SELECT 'src_contacts' AS table_name, row_no, (CASE WHEN (mobile_phone IS NULL OR trim(mobile_phone) = '' OR lower(trim(mobile_phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') END) AS phone_digits, (CASE WHEN (CASE WHEN length((CASE WHEN (mobile_phone IS NULL OR trim(mobile_phone) = '' OR lower(trim(mobile_phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') END)) = 11 AND starts_with((CASE WHEN (mobile_phone IS NULL OR trim(mobile_phone) = '' OR lower(trim(mobile_phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') END), '1') THEN substr((CASE WHEN (mobile_phone IS NULL OR trim(mobile_phone) = '' OR lower(trim(mobile_phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') END), 2) ELSE (CASE WHEN (mobile_phone IS NULL OR trim(mobile_phone) = '' OR lower(trim(mobile_phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') END) END) IS NULL THEN NULL WHEN regexp_replace((CASE WHEN length((CASE WHEN (mobile_phone IS NULL OR trim(mobile_phone) = '' OR lower(trim(mobile_phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') END)) = 11 AND starts_with((CASE WHEN (mobile_phone IS NULL OR trim(mobile_phone) = '' OR lower(trim(mobile_phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') END), '1') THEN substr((CASE WHEN (mobile_phone IS NULL OR trim(mobile_phone) = '' OR lower(trim(mobile_phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') END), 2) ELSE (CASE WHEN (mobile_phone IS NULL OR trim(mobile_phone) = '' OR lower(trim(mobile_phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') END) END), '^0+', '') = '' THEN '0' ELSE regexp_replace((CASE WHEN length((CASE WHEN (mobile_phone IS NULL OR trim(mobile_phone) = '' OR lower(trim(mobile_phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') END)) = 11 AND starts_with((CASE WHEN (mobile_phone IS NULL OR trim(mobile_phone) = '' OR lower(trim(mobile_phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') END), '1') THEN substr((CASE WHEN (mobile_phone IS NULL OR trim(mobile_phone) = '' OR lower(trim(mobile_phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') END), 2) ELSE (CASE WHEN (mobile_phone IS NULL OR trim(mobile_phone) = '' OR lower(trim(mobile_phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') END) END), '^0+', '') END) AS phone_national, CASE WHEN length((CASE WHEN (mobile_phone IS NULL OR trim(mobile_phone) = '' OR lower(trim(mobile_phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') END)) > 10 THEN right((CASE WHEN (mobile_phone IS NULL OR trim(mobile_phone) = '' OR lower(trim(mobile_phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') END), 10) ELSE (CASE WHEN (mobile_phone IS NULL OR trim(mobile_phone) = '' OR lower(trim(mobile_phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') END) END AS phone_last10 FROM src_contacts
UNION ALL
SELECT 'tgt_deposit_contacts' AS table_name, row_no, (CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END) AS phone_digits, (CASE WHEN (CASE WHEN length((CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END)) = 11 AND starts_with((CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END), '1') THEN substr((CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END), 2) ELSE (CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END) END) IS NULL THEN NULL WHEN regexp_replace((CASE WHEN length((CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END)) = 11 AND starts_with((CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END), '1') THEN substr((CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END), 2) ELSE (CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END) END), '^0+', '') = '' THEN '0' ELSE regexp_replace((CASE WHEN length((CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END)) = 11 AND starts_with((CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END), '1') THEN substr((CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END), 2) ELSE (CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END) END), '^0+', '') END) AS phone_national, CASE WHEN length((CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END)) > 10 THEN right((CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END), 10) ELSE (CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END) END AS phone_last10 FROM tgt_deposit_contacts
