SELECT * FROM merged_summaries
