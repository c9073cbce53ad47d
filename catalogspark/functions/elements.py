"""Atomic weights and molecular weight calculation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from catalogspark.functions.basic import ColumnOrName
from catalogspark.functions.text import trim

# Atomic weights in periodic table order. Elements without a standard atomic weight use
# the mass number of a long-lived isotope.
ATOMIC_WEIGHTS = """
    H=1.008 He=4.003 Li=6.941 Be=9.012 B=10.811 C=12.011 N=14.007 O=15.999 F=18.998 Ne=20.180
    Na=22.990 Mg=24.305 Al=26.982 Si=28.086 P=30.974 S=32.067 Cl=35.453 Ar=39.948
    K=39.098 Ca=40.078 Sc=44.956 Ti=47.867 V=50.942 Cr=51.996 Mn=54.938 Fe=55.845 Co=58.933
    Ni=58.693 Cu=63.546 Zn=65.38 Ga=69.723 Ge=72.630 As=74.922 Se=78.971 Br=79.904 Kr=83.798
    Rb=85.468 Sr=87.62 Y=88.906 Zr=91.224 Nb=92.906 Mo=95.95 Tc=98 Ru=101.07 Rh=102.906
    Pd=106.42 Ag=107.868 Cd=112.414 In=114.818 Sn=118.710 Sb=121.760 Te=127.60 I=126.904 Xe=131.293
    Cs=132.905 Ba=137.327 La=138.905 Ce=140.116 Pr=140.908 Nd=144.242 Pm=145 Sm=150.36 Eu=151.964
    Gd=157.25 Tb=158.925 Dy=162.500 Ho=164.930 Er=167.259 Tm=168.934 Yb=173.045 Lu=174.967
    Hf=178.49 Ta=180.948 W=183.84 Re=186.207 Os=190.23 Ir=192.217 Pt=195.084 Au=196.967
    Hg=200.592 Tl=204.383 Pb=207.2 Bi=208.980 Po=209 At=210 Rn=222
    Fr=223 Ra=226 Ac=227 Th=232.038 Pa=231.036 U=238.029 Np=237 Pu=244 Am=243 Cm=247 Bk=247 Cf=251
    Es=252 Fm=257 Md=258 No=259 Lr=262 Rf=267 Db=268 Sg=269 Bh=270 Hs=269 Mt=278 Ds=281 Rg=282
    Cn=285 Nh=286 Fl=289 Mc=290 Lv=293 Ts=294 Og=294
"""

SYMBOL_PATTERN = "[A-Z][a-z]?"
FORMULA_PATTERN = rf"\A(?:{SYMBOL_PATTERN}\d*+)++(?:[+-]\d*)?\z"


def atomic_weight_thousandths(symbol: Column) -> Column:
    """Return an element's weight in whole thousandths so that sums are exact; null if unknown."""
    weight_map = F.str_to_map(
        F.lit(",".join(ATOMIC_WEIGHTS.split())), F.lit(","), F.lit("=")
    )
    return F.rint(
        F.try_element_at(weight_map.cast("map<string, double>"), symbol) * 1000
    )


def total_weight(weights: Column) -> Column:
    """Sum an array of weights in thousandths, divide by 1000 and round half up to 2 decimals.

    Returns null if any weight is null.
    """
    return F.round(
        F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight) / 1000, 2
    )


def formula_weight(formula: ColumnOrName) -> Column:
    """Compute the weight of a formula such as 'C3H8O3' or 'C6H5O7-3'; null for any other notation."""
    valid_formula = F.regexp_substr(trim(formula), F.lit(FORMULA_PATTERN))
    symbols, counts = (
        F.regexp_extract_all(valid_formula, F.lit(rf"({SYMBOL_PATTERN})(\d*)"), n)
        for n in (1, 2)
    )

    def element_weight(symbol: Column, count: Column) -> Column:
        return atomic_weight_thousandths(symbol) * F.when(count == "", 1.0).otherwise(
            count.cast("double")
        )

    return total_weight(F.zip_with(symbols, counts, element_weight))
