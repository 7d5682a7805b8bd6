SELECT TYPED(daily_member_summary), load_date, loaded_at FROM raw_daily_summaries
