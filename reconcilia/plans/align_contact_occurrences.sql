-- uses: contact_record_keys
-- Source and target contacts sharing a record key, paired i-th with i-th.
WITH n AS (SELECT *, row_number() OVER (PARTITION BY side, entity, name, phone, relationship ORDER BY row_no) AS occ
           FROM contact_record_keys)
SELECT COALESCE(s.entity, t.entity) AS entity, COALESCE(s.name, t.name) AS name, COALESCE(s.phone, t.phone) AS phone,
       COALESCE(s.relationship, t.relationship) AS relationship, CAST(COALESCE(s.occ, t.occ) AS INTEGER) AS occurrence,
       s.row_no AS source_row_no, t.row_no AS target_row_no
FROM (SELECT * FROM n WHERE side = 'source') s
FULL OUTER JOIN (SELECT * FROM n WHERE side = 'target') t
  ON s.entity = t.entity AND s.name IS NOT DISTINCT FROM t.name AND s.phone IS NOT DISTINCT FROM t.phone
     AND s.relationship IS NOT DISTINCT FROM t.relationship AND s.occ = t.occ
