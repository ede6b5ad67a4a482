"""Tiny hand-written raw files with known answers."""

# Per-movie rating files, a probe whose movie 1 header recurs, and a qualifying set.
MOVIE_FILES = {
    "mv_0000001.txt": ["1:", "10,3,2005-09-06", "11,5,2005-05-13", "11,2,2005-04-01", "12,4,2005-10-19"],
    "mv_0000002.txt": ["2:", "10,4,2004-01-02", "11,1,2004-02-03", "13,2,2004-03-04"],
    "mv_0000003.txt": ["3:", "12,5,2003-07-08"],
    "mv_0017770.txt": ["17770:", "10,2,2005-01-01", "12,3,2005-01-02"],
}
PROBE = {"probe.txt": ["1:", "11", "99", "2:", "13", "17770:", "10", "1:", "12"]}
QUALIFYING = {"qualifying.txt": ["1:", "13,2005-12-19", "3:", "10,2005-11-01"]}


def crlf(files: dict[str, list[str]]) -> dict[str, list[str]]:
    return {name: [t + "\r" for t in texts] for name, texts in files.items()}
