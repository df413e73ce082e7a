SELECT kind, fetch_id, page, state, result_count FROM judged_pages
