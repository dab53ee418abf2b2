-- Deposit distribution wording as amount or percentage.
SELECT 'src_deposits' AS table_name, row_no, CASE WHEN (contains((CASE WHEN (deposit_type IS NULL OR trim(deposit_type) = '' OR lower(trim(deposit_type)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(deposit_type, '\s+', ' ', 'g'))) END), 'flat') AND contains((CASE WHEN (deposit_type IS NULL OR trim(deposit_type) = '' OR lower(trim(deposit_type)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(deposit_type, '\s+', ' ', 'g'))) END), 'dollar')) OR contains((CASE WHEN (deposit_type IS NULL OR trim(deposit_type) = '' OR lower(trim(deposit_type)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(deposit_type, '\s+', ' ', 'g'))) END), 'amount') THEN 'amount' WHEN contains((CASE WHEN (deposit_type IS NULL OR trim(deposit_type) = '' OR lower(trim(deposit_type)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(deposit_type, '\s+', ' ', 'g'))) END), '%') OR contains((CASE WHEN (deposit_type IS NULL OR trim(deposit_type) = '' OR lower(trim(deposit_type)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(deposit_type, '\s+', ' ', 'g'))) END), 'percent') OR contains((CASE WHEN (deposit_type IS NULL OR trim(deposit_type) = '' OR lower(trim(deposit_type)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(deposit_type, '\s+', ' ', 'g'))) END), 'age') THEN 'percentage' WHEN contains((CASE WHEN (deposit_type IS NULL OR trim(deposit_type) = '' OR lower(trim(deposit_type)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(deposit_type, '\s+', ' ', 'g'))) END), 'partial') THEN 'amount' WHEN contains((CASE WHEN (deposit_type IS NULL OR trim(deposit_type) = '' OR lower(trim(deposit_type)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(deposit_type, '\s+', ' ', 'g'))) END), 'full') THEN 'percentage' ELSE (CASE WHEN (deposit_type IS NULL OR trim(deposit_type) = '' OR lower(trim(deposit_type)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(deposit_type, '\s+', ' ', 'g'))) END) END AS distribution FROM src_deposits
UNION ALL
SELECT 'tgt_deposit_contacts' AS table_name, row_no, CASE WHEN (contains((CASE WHEN (paycheck_distribution IS NULL OR trim(paycheck_distribution) = '' OR lower(trim(paycheck_distribution)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(paycheck_distribution, '\s+', ' ', 'g'))) END), 'flat') AND contains((CASE WHEN (paycheck_distribution IS NULL OR trim(paycheck_distribution) = '' OR lower(trim(paycheck_distribution)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(paycheck_distribution, '\s+', ' ', 'g'))) END), 'dollar')) OR contains((CASE WHEN (paycheck_distribution IS NULL OR trim(paycheck_distribution) = '' OR lower(trim(paycheck_distribution)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(paycheck_distribution, '\s+', ' ', 'g'))) END), 'amount') THEN 'amount' WHEN contains((CASE WHEN (paycheck_distribution IS NULL OR trim(paycheck_distribution) = '' OR lower(trim(paycheck_distribution)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(paycheck_distribution, '\s+', ' ', 'g'))) END), '%') OR contains((CASE WHEN (paycheck_distribution IS NULL OR trim(paycheck_distribution) = '' OR lower(trim(paycheck_distribution)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(paycheck_distribution, '\s+', ' ', 'g'))) END), 'percent') OR contains((CASE WHEN (paycheck_distribution IS NULL OR trim(paycheck_distribution) = '' OR lower(trim(paycheck_distribution)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(paycheck_distribution, '\s+', ' ', 'g'))) END), 'age') THEN 'percentage' WHEN contains((CASE WHEN (paycheck_distribution IS NULL OR trim(paycheck_distribution) = '' OR lower(trim(paycheck_distribution)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(paycheck_distribution, '\s+', ' ', 'g'))) END), 'partial') THEN 'amount' WHEN contains((CASE WHEN (paycheck_distribution IS NULL OR trim(paycheck_distribution) = '' OR lower(trim(paycheck_distribution)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(paycheck_distribution, '\s+', ' ', 'g'))) END), 'full') THEN 'percentage' ELSE (CASE WHEN (paycheck_distribution IS NULL OR trim(paycheck_distribution) = '' OR lower(trim(paycheck_distribution)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(paycheck_distribution, '\s+', ' ', 'g'))) END) END AS distribution FROM tgt_deposit_contacts
