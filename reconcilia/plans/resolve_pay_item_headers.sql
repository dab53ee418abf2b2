-- Source and target register columns of every pay-item mapping row.
SELECT i.row_no, i.source_name, i.item,
  (SELECT arg_min(h.column_name, r * 1000 + h.header_position) FROM (
     SELECT column_name, header_position,
            CASE WHEN header = i.sname THEN 1 WHEN lower(header) = lower(i.sname) THEN 2
                 WHEN regexp_replace(header, '^(?i)(VOLUNTARY DEDUCTION : |ADDITIONAL HOURS : |ADDITIONAL EARNINGS : |DIRECT DEPOSIT : |MEMO : |MEMO - )', '') = regexp_replace(i.sname, '^(?i)(VOLUNTARY DEDUCTION : |ADDITIONAL HOURS : |ADDITIONAL EARNINGS : |DIRECT DEPOSIT : |MEMO : |MEMO - )', '') THEN 3
                 WHEN lower(regexp_replace(header, '^(?i)(VOLUNTARY DEDUCTION : |ADDITIONAL HOURS : |ADDITIONAL EARNINGS : |DIRECT DEPOSIT : |MEMO : |MEMO - )', '')) = lower(regexp_replace(i.sname, '^(?i)(VOLUNTARY DEDUCTION : |ADDITIONAL HOURS : |ADDITIONAL EARNINGS : |DIRECT DEPOSIT : |MEMO : |MEMO - )', '')) THEN 4 END AS r
     FROM export_headers WHERE table_name = 'src_pay_history') h WHERE r IS NOT NULL) AS source_column,
  (SELECT arg_min(column_name, header_position) FROM export_headers
   WHERE table_name = 'tgt_pay_history' AND trim(header) = trim(i.item)) AS target_column
FROM (SELECT row_no, source_name, trim(source_name) AS sname,
          CASE WHEN (target_name IS NULL OR trim(target_name) = '' OR lower(trim(target_name)) IN ('nan','none','null')) OR lower(trim(target_name)) = 'na' THEN trim(source_name) ELSE trim(target_name) END AS item
   FROM mapping_sheets WHERE sheet = 'pay_items' AND NOT (source_name IS NULL OR trim(source_name) = '' OR lower(trim(source_name)) IN ('nan','none','null'))) i
