SELECT * FROM current_summaries
