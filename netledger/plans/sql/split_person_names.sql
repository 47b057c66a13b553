WITH n AS (SELECT ord, list_filter(regexp_split_to_array(regexp_replace(regexp_replace(coalesce(CAST(client_name AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '^M-[0-9]+[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]*', ''), '[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+'), lambda x: x <> '') AS w FROM install_orders),
k AS (SELECT ord, w, CASE WHEN len(w) >= 3 THEN 2 ELSE 1 END AS k FROM n)
SELECT ord,
  CASE WHEN len(w) = 0 THEN '' ELSE array_to_string(list_slice(w, 1, k), ' ') END AS given_name,
  CASE WHEN len(w) > k THEN array_to_string(list_slice(w, k + 1, len(w)), ' ') ELSE '' END AS family_name
FROM k
