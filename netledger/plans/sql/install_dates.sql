SELECT ord, CASE WHEN finished_at IS NULL THEN NULL ELSE split_part(replace(finished_at, ' -0500', ''), ' ', 1) END AS install_date FROM install_orders
