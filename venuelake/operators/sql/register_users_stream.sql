SELECT * FROM (__REGISTER_USERS__)
