SELECT TYPED(members), load_date, loaded_at FROM raw_members
