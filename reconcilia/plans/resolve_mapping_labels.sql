-- uses: clean_mapping
-- Each cleaned mapping label resolved to a source export column, or null.
WITH m AS (
  SELECT c.sheet, c.row_no, c.target_name, c.source_name,
         CASE c.sheet WHEN 'census' THEN 'src_positions' WHEN 'payment' THEN 'src_deposits' ELSE 'src_contacts' END AS tbl,
         lower(regexp_replace(regexp_replace(replace(trim(regexp_replace(translate(regexp_replace(c.source_name, '[\r\n' || chr(160) || ']', ' ', 'g'), chr(8216) || chr(8217) || chr(8220) || chr(8221), '''''""'), '\s+', ' ', 'g')), '*', ''), '^"+|"+$', '', 'g'), '^''+|''+$', '', 'g')) AS lab
  FROM clean_mapping c WHERE c.sheet IN ('census', 'payment', 'contact')),
mp AS (
  SELECT *, list_filter(list_transform(regexp_split_to_array(lab, '[(),/;]|\bor\b'), lambda p: trim(p)), lambda p: p <> '') AS parts,
            list_filter(list_transform(string_split(lab, ' - '), lambda p: trim(p)), lambda p: p <> '') AS dash
  FROM m),
h AS (SELECT table_name, column_name, header_position, lower(regexp_replace(regexp_replace(replace(trim(regexp_replace(translate(regexp_replace(header, '[\r\n' || chr(160) || ']', ' ', 'g'), chr(8216) || chr(8217) || chr(8220) || chr(8221), '''''""'), '\s+', ' ', 'g')), '*', ''), '^"+|"+$', '', 'g'), '^''+|''+$', '', 'g')) AS hh FROM export_headers),
ranked AS (
  SELECT mp.sheet, mp.row_no, h.column_name, h.header_position,
         CASE WHEN h.hh = mp.lab THEN 1 WHEN list_contains(mp.parts, h.hh) THEN 2
              WHEN list_contains(mp.dash, h.hh) THEN 3 WHEN contains(h.hh, mp.lab) OR contains(mp.lab, h.hh) THEN 4 END AS r
  FROM mp JOIN h ON h.table_name = mp.tbl)
SELECT m.sheet, m.row_no, m.target_name, m.source_name,
       (SELECT arg_min(column_name, r * 1000 + header_position) FROM ranked x
        WHERE x.sheet = m.sheet AND x.row_no = m.row_no AND x.r IS NOT NULL) AS resolved_column
FROM m
