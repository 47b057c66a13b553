SELECT ord, CAST((CASE WHEN d IS NULL THEN 0
  WHEN (year(d) - 2025) * 12 + month(d) - 11 BETWEEN 1 AND 24 THEN (year(d) - 2025) * 12 + month(d) - 11 ELSE 0 END) AS INTEGER) AS month FROM (SELECT ord, try_strptime(regexp_extract(coalesce(created_at, ''), '[0-9]{2}/[0-9]{2}/[0-9]{4}', 0), '%d/%m/%Y') AS d FROM ticket_exports)
