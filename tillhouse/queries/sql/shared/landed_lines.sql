SELECT TYPED(transactions), load_date, TRY_CAST(unit_price::HUGEINT * quantity AS BIGINT) AS amount
FROM loaded_documents WHERE collection_name = 'transactions'
