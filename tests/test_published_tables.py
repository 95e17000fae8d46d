"""Published census figures reproduce the published growth and share tables.

Input: published census totals of a region of nine municipalities, the
region, its state and the country (NULL where a municipality did not yet
exist). Expected: the published annual growth rates (two decimals) and the
municipalities' shares of the region (one decimal).
"""

from __future__ import annotations

from terrastat.plans.panel import (ALL_YEARS, growth_table, growth_table_text, shares_of_region,
                                   share_table_text)

# (code, rank, totals 1970, 1980, 1991, 2000, 2010, 2022); rank 1 municipality,
# 2 region, 3 state, 4 country. The totals are published figures; the codes of
# the municipalities other than 3301009 and 3302403 are made up for the test.
POPULATION = [
    (3300936, 1, None, None, None, 8666, 13359, 13847),
    (3301009, 1, 318806, 348542, 389109, 407168, 463731, 483540),
    (3301157, 1, None, None, None, 12595, 12600, 12958),
    (3301405, 1, 11560, 13624, 16963, 18782, 21211, 21104),
    (3302403, 1, 65318, 75863, 100895, 132461, 206728, 246391),
    (3304151, 1, None, None, 10467, 13674, 20242, 22393),
    (3304755, 1, None, None, None, 41475, 41354, 45059),
    (3304805, 1, 35143, 34973, 34581, 36789, 37543, 38961),
    (3305000, 1, 55619, 54588, 59561, 27682, 32747, 36573),
    (3302, 2, 486446, 527590, 611576, 699292, 849515, 920826),
    (33, 3, 8994802, 11291631, 12807706, 14392106, 15989929, 16055174),
    (1, 4, 93134846, 119011052, 146825475, 169872856, 190755799, 203080756),
]

GROWTH = {
    3300936: ["...", "...", "...", "4,33%", "0,30%"],
    3301009: ["0,89%", "1,00%", "0,51%", "1,30%", "0,35%"],
    3301157: ["...", "...", "...", "0,00%", "0,23%"],
    3301405: ["1,64%", "1,99%", "1,14%", "1,22%", "-0,04%"],
    3302403: ["1,50%", "2,59%", "3,05%", "4,45%", "1,46%"],
    3304151: ["...", "...", "3,00%", "3,92%", "0,84%"],
    3304755: ["...", "...", "...", "-0,03%", "0,72%"],
    3304805: ["-0,05%", "-0,10%", "0,69%", "0,20%", "0,31%"],
    3305000: ["-0,19%", "0,79%", "-8,59%", "1,68%", "0,92%"],
    3302: ["0,81%", "1,34%", "1,50%", "1,95%", "0,67%"],
    33: ["2,27%", "1,15%", "1,31%", "1,05%", "0,03%"],
    1: ["2,45%", "1,91%", "1,64%", "1,16%", "0,52%"],
}

SHARES = {
    3300936: ["...", "...", "...", "1,2%", "1,6%", "1,5%"],
    3301009: ["65,5%", "66,1%", "63,6%", "58,2%", "54,6%", "52,5%"],
    3301157: ["...", "...", "...", "1,8%", "1,5%", "1,4%"],
    3301405: ["2,4%", "2,6%", "2,8%", "2,7%", "2,5%", "2,3%"],
    3302403: ["13,4%", "14,4%", "16,5%", "18,9%", "24,3%", "26,8%"],
    3304151: ["...", "...", "1,7%", "2,0%", "2,4%", "2,4%"],
    3304755: ["...", "...", "...", "5,9%", "4,9%", "4,9%"],
    3304805: ["7,2%", "6,6%", "5,7%", "5,3%", "4,4%", "4,2%"],
    3305000: ["11,4%", "10,3%", "9,7%", "4,0%", "3,9%", "4,0%"],
    None: ["100,0%"] * 6,
}


def _panel(spark):
    cols = ", ".join(f"total{y} bigint" for y in ALL_YEARS)
    return spark.createDataFrame([(c, str(c), o, *t) for c, o, *t in POPULATION],
                                 f"ut_co bigint, ut string, ordem int, {cols}")


def test_growth_strings(spark):
    rows = growth_table_text(growth_table(_panel(spark))).collect()
    got = {r.ut_co: [r[c] for c in r.__fields__[3:]] for r in rows}
    assert got == GROWTH


def test_share_strings(spark):
    rows = share_table_text(shares_of_region(_panel(spark))).collect()
    got = {r.ut_co: [r[f"s{y}"] for y in ALL_YEARS] for r in rows}
    assert got == SHARES
