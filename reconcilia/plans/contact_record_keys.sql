-- Record key of every emergency contact on both sides.
SELECT side, row_no, entity, name, phone, relationship FROM (
  SELECT 'source' AS side, row_no, CASE WHEN associate_id IS NULL OR trim(replace(associate_id, chr(160), ' ')) = '' OR lower(trim(replace(associate_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(associate_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity, (CASE WHEN (contact_name IS NULL OR trim(contact_name) = '' OR lower(trim(contact_name)) IN ('nan','none','null')) OR len(list_filter(string_split_regex(trim(replace(regexp_replace(lower(contact_name), '[^a-z0-9,\s]', ' ', 'g'), ',', ' ')), '\s+'), lambda w: w <> '')) = 0 OR (CASE WHEN len(list_filter(list_transform(string_split(regexp_replace(lower(contact_name), '[^a-z0-9,\s]', ' ', 'g'), ','), lambda p: trim(p)), lambda p: p <> '')) >= 2 THEN concat_ws(' ', list_filter(string_split_regex(trim(replace(list_filter(list_transform(string_split(regexp_replace(lower(contact_name), '[^a-z0-9,\s]', ' ', 'g'), ','), lambda p: trim(p)), lambda p: p <> '')[2], ',', ' ')), '\s+'), lambda w: w <> '')[1], list_filter(string_split_regex(trim(replace(list_filter(list_transform(string_split(regexp_replace(lower(contact_name), '[^a-z0-9,\s]', ' ', 'g'), ','), lambda p: trim(p)), lambda p: p <> '')[1], ',', ' ')), '\s+'), lambda w: w <> '')[-1]) ELSE CASE WHEN len(list_filter(string_split_regex(trim(replace(regexp_replace(lower(contact_name), '[^a-z0-9,\s]', ' ', 'g'), ',', ' ')), '\s+'), lambda w: w <> '')) >= 2 THEN list_filter(string_split_regex(trim(replace(regexp_replace(lower(contact_name), '[^a-z0-9,\s]', ' ', 'g'), ',', ' ')), '\s+'), lambda w: w <> '')[1] || ' ' || list_filter(string_split_regex(trim(replace(regexp_replace(lower(contact_name), '[^a-z0-9,\s]', ' ', 'g'), ',', ' ')), '\s+'), lambda w: w <> '')[-1] ELSE list_filter(string_split_regex(trim(replace(regexp_replace(lower(contact_name), '[^a-z0-9,\s]', ' ', 'g'), ',', ' ')), '\s+'), lambda w: w <> '')[1] END END) = '' THEN NULL ELSE (CASE WHEN len(list_filter(list_transform(string_split(regexp_replace(lower(contact_name), '[^a-z0-9,\s]', ' ', 'g'), ','), lambda p: trim(p)), lambda p: p <> '')) >= 2 THEN concat_ws(' ', list_filter(string_split_regex(trim(replace(list_filter(list_transform(string_split(regexp_replace(lower(contact_name), '[^a-z0-9,\s]', ' ', 'g'), ','), lambda p: trim(p)), lambda p: p <> '')[2], ',', ' ')), '\s+'), lambda w: w <> '')[1], list_filter(string_split_regex(trim(replace(list_filter(list_transform(string_split(regexp_replace(lower(contact_name), '[^a-z0-9,\s]', ' ', 'g'), ','), lambda p: trim(p)), lambda p: p <> '')[1], ',', ' ')), '\s+'), lambda w: w <> '')[-1]) ELSE CASE WHEN len(list_filter(string_split_regex(trim(replace(regexp_replace(lower(contact_name), '[^a-z0-9,\s]', ' ', 'g'), ',', ' ')), '\s+'), lambda w: w <> '')) >= 2 THEN list_filter(string_split_regex(trim(replace(regexp_replace(lower(contact_name), '[^a-z0-9,\s]', ' ', 'g'), ',', ' ')), '\s+'), lambda w: w <> '')[1] || ' ' || list_filter(string_split_regex(trim(replace(regexp_replace(lower(contact_name), '[^a-z0-9,\s]', ' ', 'g'), ',', ' ')), '\s+'), lambda w: w <> '')[-1] ELSE list_filter(string_split_regex(trim(replace(regexp_replace(lower(contact_name), '[^a-z0-9,\s]', ' ', 'g'), ',', ' ')), '\s+'), lambda w: w <> '')[1] END END) END) AS name,
         (CASE WHEN length((CASE WHEN (mobile_phone IS NULL OR trim(mobile_phone) = '' OR lower(trim(mobile_phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') END)) > 10 THEN right((CASE WHEN (mobile_phone IS NULL OR trim(mobile_phone) = '' OR lower(trim(mobile_phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') END), 10) ELSE (CASE WHEN (mobile_phone IS NULL OR trim(mobile_phone) = '' OR lower(trim(mobile_phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(mobile_phone), '\.0$', ''), '[^0-9]', '', 'g') END) END) AS phone, (CASE WHEN (relationship_description IS NULL OR trim(relationship_description) = '' OR lower(trim(relationship_description)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(relationship_description, '\s+', ' ', 'g'))) END) AS relationship FROM src_contacts
  UNION ALL
  SELECT 'target', row_no, CASE WHEN employee_id IS NULL OR trim(replace(employee_id, chr(160), ' ')) = '' OR lower(trim(replace(employee_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(employee_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END, (CASE WHEN (name IS NULL OR trim(name) = '' OR lower(trim(name)) IN ('nan','none','null')) OR len(list_filter(string_split_regex(trim(replace(regexp_replace(lower(name), '[^a-z0-9,\s]', ' ', 'g'), ',', ' ')), '\s+'), lambda w: w <> '')) = 0 OR (CASE WHEN len(list_filter(list_transform(string_split(regexp_replace(lower(name), '[^a-z0-9,\s]', ' ', 'g'), ','), lambda p: trim(p)), lambda p: p <> '')) >= 2 THEN concat_ws(' ', list_filter(string_split_regex(trim(replace(list_filter(list_transform(string_split(regexp_replace(lower(name), '[^a-z0-9,\s]', ' ', 'g'), ','), lambda p: trim(p)), lambda p: p <> '')[2], ',', ' ')), '\s+'), lambda w: w <> '')[1], list_filter(string_split_regex(trim(replace(list_filter(list_transform(string_split(regexp_replace(lower(name), '[^a-z0-9,\s]', ' ', 'g'), ','), lambda p: trim(p)), lambda p: p <> '')[1], ',', ' ')), '\s+'), lambda w: w <> '')[-1]) ELSE CASE WHEN len(list_filter(string_split_regex(trim(replace(regexp_replace(lower(name), '[^a-z0-9,\s]', ' ', 'g'), ',', ' ')), '\s+'), lambda w: w <> '')) >= 2 THEN list_filter(string_split_regex(trim(replace(regexp_replace(lower(name), '[^a-z0-9,\s]', ' ', 'g'), ',', ' ')), '\s+'), lambda w: w <> '')[1] || ' ' || list_filter(string_split_regex(trim(replace(regexp_replace(lower(name), '[^a-z0-9,\s]', ' ', 'g'), ',', ' ')), '\s+'), lambda w: w <> '')[-1] ELSE list_filter(string_split_regex(trim(replace(regexp_replace(lower(name), '[^a-z0-9,\s]', ' ', 'g'), ',', ' ')), '\s+'), lambda w: w <> '')[1] END END) = '' THEN NULL ELSE (CASE WHEN len(list_filter(list_transform(string_split(regexp_replace(lower(name), '[^a-z0-9,\s]', ' ', 'g'), ','), lambda p: trim(p)), lambda p: p <> '')) >= 2 THEN concat_ws(' ', list_filter(string_split_regex(trim(replace(list_filter(list_transform(string_split(regexp_replace(lower(name), '[^a-z0-9,\s]', ' ', 'g'), ','), lambda p: trim(p)), lambda p: p <> '')[2], ',', ' ')), '\s+'), lambda w: w <> '')[1], list_filter(string_split_regex(trim(replace(list_filter(list_transform(string_split(regexp_replace(lower(name), '[^a-z0-9,\s]', ' ', 'g'), ','), lambda p: trim(p)), lambda p: p <> '')[1], ',', ' ')), '\s+'), lambda w: w <> '')[-1]) ELSE CASE WHEN len(list_filter(string_split_regex(trim(replace(regexp_replace(lower(name), '[^a-z0-9,\s]', ' ', 'g'), ',', ' ')), '\s+'), lambda w: w <> '')) >= 2 THEN list_filter(string_split_regex(trim(replace(regexp_replace(lower(name), '[^a-z0-9,\s]', ' ', 'g'), ',', ' ')), '\s+'), lambda w: w <> '')[1] || ' ' || list_filter(string_split_regex(trim(replace(regexp_replace(lower(name), '[^a-z0-9,\s]', ' ', 'g'), ',', ' ')), '\s+'), lambda w: w <> '')[-1] ELSE list_filter(string_split_regex(trim(replace(regexp_replace(lower(name), '[^a-z0-9,\s]', ' ', 'g'), ',', ' ')), '\s+'), lambda w: w <> '')[1] END END) END), (CASE WHEN length((CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END)) > 10 THEN right((CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END), 10) ELSE (CASE WHEN (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(phone), '\.0$', ''), '[^0-9]', '', 'g') END) END), (CASE WHEN (relationship IS NULL OR trim(relationship) = '' OR lower(trim(relationship)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(relationship, '\s+', ' ', 'g'))) END)
  FROM tgt_deposit_contacts WHERE NOT (name IS NULL OR trim(name) = '' OR lower(trim(name)) IN ('nan','none','null')) OR NOT (relationship IS NULL OR trim(relationship) = '' OR lower(trim(relationship)) IN ('nan','none','null')) OR NOT (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null'))
) k WHERE entity IS NOT NULL
