SELECT page_id, strftime(CAST(fetched_at AS DATE) - 5, '%Y-%m') AS period FROM listing_pages
