-- Gender values as female, male or folded text.
SELECT 'src_positions' AS table_name, row_no, CASE WHEN contains((CASE WHEN (gender_sex_self_id IS NULL OR trim(gender_sex_self_id) = '' OR lower(trim(gender_sex_self_id)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(gender_sex_self_id, '\s+', ' ', 'g'))) END), 'female') OR contains((CASE WHEN (gender_sex_self_id IS NULL OR trim(gender_sex_self_id) = '' OR lower(trim(gender_sex_self_id)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(gender_sex_self_id, '\s+', ' ', 'g'))) END), 'woman') THEN 'female' WHEN contains((CASE WHEN (gender_sex_self_id IS NULL OR trim(gender_sex_self_id) = '' OR lower(trim(gender_sex_self_id)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(gender_sex_self_id, '\s+', ' ', 'g'))) END), 'male') OR contains((CASE WHEN (gender_sex_self_id IS NULL OR trim(gender_sex_self_id) = '' OR lower(trim(gender_sex_self_id)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(gender_sex_self_id, '\s+', ' ', 'g'))) END), 'man') THEN 'male' ELSE (CASE WHEN (gender_sex_self_id IS NULL OR trim(gender_sex_self_id) = '' OR lower(trim(gender_sex_self_id)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(gender_sex_self_id, '\s+', ' ', 'g'))) END) END AS gender FROM src_positions
UNION ALL
SELECT 'tgt_census' AS table_name, row_no, CASE WHEN contains((CASE WHEN (gender IS NULL OR trim(gender) = '' OR lower(trim(gender)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(gender, '\s+', ' ', 'g'))) END), 'female') OR contains((CASE WHEN (gender IS NULL OR trim(gender) = '' OR lower(trim(gender)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(gender, '\s+', ' ', 'g'))) END), 'woman') THEN 'female' WHEN contains((CASE WHEN (gender IS NULL OR trim(gender) = '' OR lower(trim(gender)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(gender, '\s+', ' ', 'g'))) END), 'male') OR contains((CASE WHEN (gender IS NULL OR trim(gender) = '' OR lower(trim(gender)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(gender, '\s+', ' ', 'g'))) END), 'man') THEN 'male' ELSE (CASE WHEN (gender IS NULL OR trim(gender) = '' OR lower(trim(gender)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(gender, '\s+', ' ', 'g'))) END) END AS gender FROM tgt_census
