SELECT TYPED(daily_member_summary), load_date
FROM loaded_documents WHERE collection_name = 'daily_member_summary'
