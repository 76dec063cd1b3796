-- Pairs of load runs whose reserved id ranges overlap.
SELECT a.load_id AS load_id_a, b.load_id AS load_id_b, a.status AS status_a, b.status AS status_b,
       greatest(a.first_id, b.first_id) AS overlap_first, least(a.last_id, b.last_id) AS overlap_last
FROM load_ledger a JOIN load_ledger b
  ON a.load_id < b.load_id AND a.first_id <= b.last_id AND b.first_id <= a.last_id
WHERE a.first_id <= a.last_id AND b.first_id <= b.last_id
