"""Jobs: each takes a session and the location of the input tables and returns a DataFrame.

Jobs compose the operators with the documented defaults; the ones that maintain
a mart or a history table also write it below the shared workspace folder.
"""
