SELECT * FROM mtd_t
