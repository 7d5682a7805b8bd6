SELECT * FROM member_mart
