SELECT TYPED(transactions), load_date, loaded_at FROM raw_transactions
