"""Hand-written raw input and the expected output lines for each job."""

# Synthetic data. Vehicle 1 reports twice from the exit lane; 2 averages exactly 60 and 10
# just over; 9 has one report; 8 and 6 change expressway; 3 drives west and ties with 1 after
# truncation; 4 is just outside segments 10 to 12; 5 crosses an hour boundary.
REPORTS = """\
0,1,70,0,1,0,10,52800
30,1,70,0,4,0,11,58080
60,1,72,0,4,0,11,59000
69,2,60,1,2,0,12,63360
90,10,61,0,2,0,12,63400
120,10,60,0,2,0,12,64000
150,9,80,0,1,0,10,52900
160,8,50,1,1,0,10,53000
190,8,90,0,1,0,10,54000
200,3,71,1,4,1,11,60000
230,3,72,1,3,1,11,58100
240,4,99,0,1,0,9,47520
270,4,99,0,1,0,13,68640
3599,5,40,1,4,0,11,58200
3600,5,100,1,4,0,11,58300
3700,6,70,2,3,0,11,58400
3730,6,35,0,3,0,11,59400
7200,7,30,0,4,0,11,58500
"""

EXIT_USAGE = ["200,1,4,2", "30,0,4,2", "3600,1,4,1", "7200,0,4,1"]

# 1800-second windows, segments 10 to 12, speed limit 60.
SPEEDERS = ["0,0,3,[ 1 - 9 - 10 ]", "160,1,1,[ 8 ]", "3600,1,1,[ 5 ]"]

# Segment 11.
SPEEDS = ["1,0,71", "3,1,71", "5,1,100", "5,1,40", "6,2,52", "7,0,30"]
FASTEST_VEHICLE_LINES = ["1,0,71", "5,1,100", "7,0,30"]
