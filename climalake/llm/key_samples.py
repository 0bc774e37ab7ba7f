"""Labelled samples that tell random keys from identifiers.

Keys are drawn evenly from one alphabet, so their character pairs have known
frequencies, and no drawn strings are needed.  Identifiers are words of common
use joined in the usual styles, with the numbers people put in them: years,
versions, dates, sizes and counters.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np

_LOWER, _UPPER, _DIGITS = string.ascii_lowercase, string.ascii_uppercase, string.digits
ALPHABETS = (
    _DIGITS + "abcdef", _DIGITS + "ABCDEF", _DIGITS + _LOWER, _DIGITS + _UPPER, _UPPER + "234567",
    _DIGITS + _LOWER + _UPPER, _DIGITS + _LOWER + _UPPER + "+/", _DIGITS + _LOWER + _UPPER + "-_",
)

WORDS = """
account action address admin album alpha amount android answer api app archive array article asset audio
author auto avatar backup bank base batch beta block blog board body book branch bucket buffer build button
cache calendar call camera card cart category center channel chapter chart check city class client cloud code
color column comment commit common company config contact content control copy count country course create
customer daily dashboard data database date debug default delete demo deploy detail device dialog digital
document domain download draft driver edit editor email encoding engine entry error event example export
factory feature field figure file filter final folder font footer form format forum frame front full function
game gallery general get global graph group guide handler hash header health help history home host hotel
icon image import index info input install invoice issue item java job journal json key kernel keyword label
language large layer layout learning level library license light limit line link linux list local lock log
login logo magazine mail main manager map market master match media member menu message meta method mobile
mode model module money month music name network new news node notes number object office offer online open
option order output package page paper parent parser part password patch path payment people phone photo
picture player plugin point policy portal post price print private process product profile program project
public python quality query question queue quick random range rate reader record red region release remote
report request research reset response result review role root route rule sample save schema school science
screen script search section secure select send server service session set setting share shop short sign
simple site size small social software source space special stage start state static status step stock
storage store story stream string student style summary support survey switch system table tag target task
team template test text theme thread ticket time title token tool topic total track training transfer
travel tree type unit update upload user utility valid value vector vendor version video view virtual
volume water weather web week weight widget width window winter word work world write year zone
anhang antrag benutzer bericht bestellung bild datei daten datum einstellung ergebnis jahr konto kunde
liste nachricht ordner rechnung schule sicherung sprache straße stadt termin verzeichnis vorlage zeitung
annuaire archives bibliotheque chemin compte dossier fichier francais image journal langue liste mairie
archivo ciudad clave cuenta datos escuela fecha imagen informe lista nombre noticias pagina usuario ventana
""".replace("ß", "ss").split()
TERMS = ("utf8 sha256 md5 base64 mp3 mp4 h264 x86_64 win32 int64 float32 ipv4 ipv6 oauth2 http2 s3 ec2 k8s i18n "
         "html5 css3 python3 log4j web2 iso8859 a4 b2b 3d 2d 4k 1080p 720p 64bit 32bit 100mb 10kg 5km 2nd 3rd "
         "1st 4th 24h v1 v2 v3 v10 q1 q2 q3 q4 rc1 beta2 covid19 co2 u2 g8").split()


def _numbers(place: int) -> str:
    year, month, day = 1990 + place * 7 % 45, 1 + place * 5 % 12, 1 + place * 11 % 28
    return (str(year), "v{0}".format(place % 10), "{0}{1:02}{2:02}".format(year, month, day), str(place % 100),
            "{0}-{1:02}-{2:02}".format(year, month, day), "{0:03}".format(place % 1000), TERMS[place % len(TERMS)],
            str(place * 7919 % 100000))[place % 8]


def identifiers() -> Iterator[str]:
    """Two or three words and a number in each style, over all words several times."""
    size = len(WORDS)
    for place in range(12 * size):
        words = [WORDS[place % size], WORDS[(place * 31 + place // size) % size], WORDS[(place * 17 + 5) % size]]
        words, number = words[:2 + place % 2], _numbers(place // 3)
        titles = [w.capitalize() for w in words]
        yield "_".join([*words, number])
        yield "-".join([*words, number])
        yield "/".join([words[0], number, *words[1:]])
        yield "-".join([number, *words])
        yield "".join([words[0], *titles[1:], number])
        yield "".join([*titles[:-1], number, titles[-1]])
        yield "_".join([*words, number]).upper()
        yield "-".join([*titles, number])
        yield "{0}={1}".format("_".join(words), number)


def pair_chances() -> np.ndarray:
    """Chance of each ASCII character after another, in identifiers and in random keys."""
    counts = np.full((2, 128, 128), 0.5)
    codes = np.frombuffer("\n".join(identifiers()).encode(), np.uint8)
    within = (codes[:-1] != 10) & (codes[1:] != 10)
    np.add.at(counts[0], (codes[:-1][within], codes[1:][within]), 1)
    for alphabet in ALPHABETS:
        places = np.frombuffer(alphabet.encode(), np.uint8)
        counts[1][np.ix_(places, places)] += 1e6 / len(places) ** 2
    return counts / counts.sum(2, keepdims=True)
