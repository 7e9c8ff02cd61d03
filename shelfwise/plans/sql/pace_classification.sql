SELECT * FROM pace
