SELECT * FROM (__PLATFORM_STATS__)
